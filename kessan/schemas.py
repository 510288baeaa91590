"""Record fields of the API datasets and the shapes of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a listed-company snapshot record.
LISTED_INFO_FIELDS = [
    "Date", "Code", "CompanyName", "CompanyNameEnglish", "Sector17Code",
    "Sector17CodeName", "Sector33Code", "Sector33CodeName", "ScaleCategory",
    "MarketCode", "MarketCodeName",
]
# The nine listing attributes (every field but Date and Code).
LISTING_ATTRIBUTES = LISTED_INFO_FIELDS[2:]

# Numeric fields of a daily price bar, in output order.
QUOTE_NUMBER_FIELDS = [
    "Open", "High", "Low", "Close", "UpperLimit", "LowerLimit", "Volume",
    "TurnoverValue", "AdjustmentFactor", "AdjustmentOpen", "AdjustmentHigh",
    "AdjustmentLow", "AdjustmentClose", "AdjustmentVolume",
]
DAILY_QUOTE_FIELDS = ["Date", "Code"] + QUOTE_NUMBER_FIELDS

# Fields of a scheduled earnings announcement record.
ANNOUNCEMENT_FIELDS = [
    "Date", "Code", "CompanyName", "FiscalYear", "SectorName", "FiscalQuarter",
    "Section", "AnnouncementDate", "AnnouncementType",
]

# Fields of a market-calendar record.
MARKET_DAY_FIELDS = ["Date", "HolidayDivision", "IsTradingDay", "MarketCode"]

# The 107 fields of a financial-statement disclosure, in the service's order.
STATEMENT_FIELDS = [
    "DisclosedDate", "DisclosedTime", "LocalCode", "DisclosureNumber", "TypeOfDocument",
    "TypeOfCurrentPeriod", "CurrentPeriodStartDate", "CurrentPeriodEndDate",
    "CurrentFiscalYearStartDate", "CurrentFiscalYearEndDate", "NextFiscalYearStartDate",
    "NextFiscalYearEndDate", "NetSales", "OperatingProfit", "OrdinaryProfit", "Profit",
    "EarningsPerShare", "DilutedEarningsPerShare", "TotalAssets", "Equity",
    "EquityToAssetRatio", "BookValuePerShare", "CashFlowsFromOperatingActivities",
    "CashFlowsFromInvestingActivities", "CashFlowsFromFinancingActivities",
    "CashAndEquivalents", "ResultDividendPerShare1stQuarter",
    "ResultDividendPerShare2ndQuarter", "ResultDividendPerShare3rdQuarter",
    "ResultDividendPerShareFiscalYearEnd", "ResultDividendPerShareAnnual",
    "DistributionsPerUnit(REIT)", "ResultTotalDividendPaidAnnual", "ResultPayoutRatioAnnual",
    "ForecastDividendPerShare1stQuarter", "ForecastDividendPerShare2ndQuarter",
    "ForecastDividendPerShare3rdQuarter", "ForecastDividendPerShareFiscalYearEnd",
    "ForecastDividendPerShareAnnual", "ForecastDistributionsPerUnit(REIT)",
    "ForecastTotalDividendPaidAnnual", "ForecastPayoutRatioAnnual",
    "NextYearForecastDividendPerShare1stQuarter", "NextYearForecastDividendPerShare2ndQuarter",
    "NextYearForecastDividendPerShare3rdQuarter",
    "NextYearForecastDividendPerShareFiscalYearEnd", "NextYearForecastDividendPerShareAnnual",
    "NextYearForecastDistributionsPerUnit(REIT)", "NextYearForecastPayoutRatioAnnual",
    "ForecastNetSales2ndQuarter", "ForecastOperatingProfit2ndQuarter",
    "ForecastOrdinaryProfit2ndQuarter", "ForecastProfit2ndQuarter",
    "ForecastEarningsPerShare2ndQuarter", "NextYearForecastNetSales2ndQuarter",
    "NextYearForecastOperatingProfit2ndQuarter", "NextYearForecastOrdinaryProfit2ndQuarter",
    "NextYearForecastProfit2ndQuarter", "NextYearForecastEarningsPerShare2ndQuarter",
    "ForecastNetSales", "ForecastOperatingProfit", "ForecastOrdinaryProfit", "ForecastProfit",
    "ForecastEarningsPerShare", "NextYearForecastNetSales", "NextYearForecastOperatingProfit",
    "NextYearForecastOrdinaryProfit", "NextYearForecastProfit",
    "NextYearForecastEarningsPerShare", "MaterialChangesInSubsidiaries",
    "SignificantChangesInTheScopeOfConsolidation",
    "ChangesBasedOnRevisionsOfAccountingStandard",
    "ChangesOtherThanOnesBasedOnRevisionsOfAccountingStandard",
    "ChangesInAccountingEstimates", "RetrospectiveRestatement",
    "NumberOfIssuedAndOutstandingSharesAtTheEndOfFiscalYearIncludingTreasuryStock",
    "NumberOfTreasuryStockAtTheEndOfFiscalYear", "AverageNumberOfShares",
    "NonConsolidatedNetSales", "NonConsolidatedOperatingProfit",
    "NonConsolidatedOrdinaryProfit", "NonConsolidatedProfit",
    "NonConsolidatedEarningsPerShare", "NonConsolidatedTotalAssets", "NonConsolidatedEquity",
    "NonConsolidatedEquityToAssetRatio", "NonConsolidatedBookValuePerShare",
    "ForecastNonConsolidatedNetSales2ndQuarter",
    "ForecastNonConsolidatedOperatingProfit2ndQuarter",
    "ForecastNonConsolidatedOrdinaryProfit2ndQuarter",
    "ForecastNonConsolidatedProfit2ndQuarter",
    "ForecastNonConsolidatedEarningsPerShare2ndQuarter",
    "NextYearForecastNonConsolidatedNetSales2ndQuarter",
    "NextYearForecastNonConsolidatedOperatingProfit2ndQuarter",
    "NextYearForecastNonConsolidatedOrdinaryProfit2ndQuarter",
    "NextYearForecastNonConsolidatedProfit2ndQuarter",
    "NextYearForecastNonConsolidatedEarningsPerShare2ndQuarter",
    "ForecastNonConsolidatedNetSales", "ForecastNonConsolidatedOperatingProfit",
    "ForecastNonConsolidatedOrdinaryProfit", "ForecastNonConsolidatedProfit",
    "ForecastNonConsolidatedEarningsPerShare", "NextYearForecastNonConsolidatedNetSales",
    "NextYearForecastNonConsolidatedOperatingProfit",
    "NextYearForecastNonConsolidatedOrdinaryProfit", "NextYearForecastNonConsolidatedProfit",
    "NextYearForecastNonConsolidatedEarningsPerShare",
]
# Statement fields that hold text or dates rather than numbers.
STATEMENT_DATE_FIELDS = [
    "DisclosedDate", "CurrentPeriodStartDate", "CurrentPeriodEndDate",
    "CurrentFiscalYearStartDate", "CurrentFiscalYearEndDate", "NextFiscalYearStartDate",
    "NextFiscalYearEndDate",
]
STATEMENT_TEXT_FIELDS = [
    "DisclosedTime", "LocalCode", "DisclosureNumber", "TypeOfDocument", "TypeOfCurrentPeriod",
    "MaterialChangesInSubsidiaries", "SignificantChangesInTheScopeOfConsolidation",
    "ChangesBasedOnRevisionsOfAccountingStandard",
    "ChangesOtherThanOnesBasedOnRevisionsOfAccountingStandard",
    "ChangesInAccountingEstimates", "RetrospectiveRestatement",
]
STATEMENT_NUMBER_FIELDS = [f for f in STATEMENT_FIELDS
                           if f not in STATEMENT_DATE_FIELDS and f not in STATEMENT_TEXT_FIELDS]

POSITION_COLUMNS = ["request_id", "page_index", "item_no", "fetched_at"]


def string_struct(fields: list[str]) -> T.StructType:
    """A record schema that reads every field as text."""
    return T.StructType([T.StructField(name, T.StringType()) for name in fields])


CELL = T.StructType([T.StructField("kind", T.StringType()),
                     T.StructField("value", T.StringType())])
SHEET_SCHEMA = T.StructType([
    T.StructField("input_id", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(CELL)),
    T.StructField("error", T.StringType()),
])
