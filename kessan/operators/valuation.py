"""Prices set against what companies disclosed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.operators.listings import market_as_of
from kessan.operators.statements import RESULTS

ISSUED = "NumberOfIssuedAndOutstandingSharesAtTheEndOfFiscalYearIncludingTreasuryStock"
TREASURY = "NumberOfTreasuryStockAtTheEndOfFiscalYear"


def daily_valuation(bars: DataFrame, statements: DataFrame) -> DataFrame:
    """Market value, price-to-book and forward price-to-earnings for every close.

    Only figures disclosed before the day count, each from the latest disclosure
    that has it.  Shares are restated for the splits since.  Bars and disclosures
    run through one window per code, which trading days bound.
    """
    none = lambda kind: F.lit(None).cast(kind)
    factor = F.when(F.col("AdjustmentFactor") > 0, F.col("AdjustmentFactor")).otherwise(1.0)
    prices = bars.select("Code", "Date", F.lit(0).alias("disclosed"), none("string").alias("time"), none("string").alias("number"),
                         "Close", factor.alias("factor"), *(none("double").alias(c) for c in ("equity", "expected", "shares")))
    known = (statements.where("LocalCode is not null and DisclosedDate is not null")
             .select(F.col("LocalCode").alias("Code"), F.col("DisclosedDate").alias("Date"), F.lit(1).alias("disclosed"),
                     F.col("DisclosedTime").alias("time"), F.col("DisclosureNumber").alias("number"),
                     none("double").alias("Close"), F.lit(1.0).alias("factor"), F.col("Equity").alias("equity"),
                     F.coalesce("ForecastProfit", "NextYearForecastProfit").alias("expected"),
                     (F.col(ISSUED) - F.coalesce(TREASURY, F.lit(0.0))).alias("shares")))
    # a day's bar comes before its disclosures, so these count from the next day on
    so_far = (Window.partitionBy("Code").orderBy("Date", "disclosed", "time", "number")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = lambda column: F.last(column, ignorenulls=True).over(so_far)
    rows = (prices.unionByName(known).withColumn("splits", F.product("factor").over(so_far))
            .withColumn("counted", F.when(F.col("shares").isNotNull(), F.struct("shares", "splits")))
            .select("Code", "Date", "disclosed", "Close", "splits", latest("equity").alias("equity"),
                    latest("expected").alias("expected"), latest("counted").alias("counted"))
            .where("disclosed = 0 and Close is not null")
            .withColumn("market_cap", F.col("Close") * F.col("counted.shares") / (F.col("splits") / F.col("counted.splits"))))
    ratio = lambda divisor: F.when(F.col(divisor) > 0, F.col("market_cap") / F.col(divisor))
    return rows.select("Code", "Date", "Close", "market_cap", ratio("equity").alias("price_to_book"),
                       ratio("expected").alias("price_to_earnings"))


def earnings_reaction(bars: DataFrame, statements: DataFrame) -> DataFrame:
    """Each company's return around a disclosure of results, against the market's.

    The return runs from the last close before the day to the first one after it.
    The market's is the mean over all codes that closed on both of these days;
    it is computed once for each pair of days.
    """
    closes = bars.where("AdjustmentClose > 0").select("Code", "Date", F.col("AdjustmentClose").alias("close"))
    results = (statements.where(F.col("DisclosedDate").isNotNull() & F.col("TypeOfDocument").contains(RESULTS))
               .select("DisclosureNumber", "LocalCode", "DisclosedDate"))
    quote = F.struct("Date", "close")
    rows = closes.select("Code", "Date", quote.alias("quote")).unionByName(
        results.select(F.col("LocalCode").alias("Code"), F.col("DisclosedDate").alias("Date"), "DisclosureNumber",
                       F.lit(True).alias("disclosed")), allowMissingColumns=True)
    day, by_code = F.unix_date("Date"), Window.partitionBy("Code")
    earlier = by_code.orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    later = by_code.orderBy(day.desc()).rangeBetween(Window.unboundedPreceding, -1)
    around = (rows.withColumn("before", F.last("quote", ignorenulls=True).over(earlier))
              .withColumn("after", F.last("quote", ignorenulls=True).over(later)).where("disclosed")
              .withColumn("whole", F.col("Code").isNotNull() & F.col("before").isNotNull() & F.col("after").isNotNull())
              .select("DisclosureNumber", F.col("Code").alias("LocalCode"), F.col("Date").alias("DisclosedDate"),
                      F.when(F.col("Code").isNotNull(), F.col("before.Date")).alias("before_date"),
                      F.when(F.col("Code").isNotNull(), F.col("after.Date")).alias("after_date"),
                      F.when(F.col("whole"), F.col("after.close") / F.col("before.close") - 1).alias("reaction")))
    pairs = around.where("reaction is not null").select("before_date", "after_date").distinct()
    market = (pairs.join(closes.select("Code", F.col("Date").alias("before_date"), F.col("close").alias("old")), "before_date")
              .join(closes.select("Code", F.col("Date").alias("after_date"), F.col("close").alias("new")), ["Code", "after_date"])
              .groupBy("before_date", "after_date").agg(F.avg(F.col("new") / F.col("old") - 1).alias("market")))
    return (around.join(market, ["before_date", "after_date"], "left")
            .select("DisclosureNumber", "LocalCode", "DisclosedDate", "before_date", "after_date", "reaction", "market",
                    (F.col("reaction") - F.col("market")).alias("excess")))


def sector_indices(returns: DataFrame, valuations: DataFrame, snaps: DataFrame) -> DataFrame:
    """Share-price indices of the whole market and of every sector, weighted by market value.

    A return counts with the company's value, and in the sector it was listed in, on the
    day the return starts from.  An index starts at 100; trading days bound its window.
    """
    weights = valuations.where("market_cap > 0").select("Code", F.col("Date").alias("prev_date"), "market_cap")
    counted = returns.where("ret is not null").join(weights, ["Code", "prev_date"])
    listed = market_as_of(counted.select("Code", F.col("Date").alias("day"), F.col("prev_date").alias("Date"), "ret", "market_cap"),
                          snaps, "Sector33CodeName", "sector")
    scope = lambda name, sector: F.struct(F.lit(name).alias("scope"), sector.alias("sector"))
    scopes = F.explode(F.array(scope("market", F.lit(None).cast("string")), scope("sector", F.col("sector"))))
    days = (listed.select("day", "ret", "market_cap", scopes.alias("of")).where("of.scope = 'market' or of.sector is not null")
            .groupBy("of.scope", "of.sector", F.col("day").alias("Date"))
            .agg(F.count("*").alias("codes"), (F.sum(F.col("ret") * F.col("market_cap")) / F.sum("market_cap")).alias("ret")))
    so_far = Window.partitionBy("scope", "sector").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("level", 100 * F.product(1 + F.col("ret")).over(so_far))


def factor_portfolios(bars: DataFrame, valuations: DataFrame, figure: str = "price_to_book", groups: int = 5) -> DataFrame:
    """Returns over the next month of companies grouped by a valuation figure, smallest first.

    A company's figure is its last one of the month, and its return runs between the last
    closes of the two months.  The number of companies bounds a month's ranking.
    """
    month = F.trunc("Date", "month").alias("month")
    chosen = (valuations.where(F.col("Code").isNotNull() & F.col(figure).isNotNull())
              .groupBy("Code", month).agg(F.max_by(figure, "Date").alias("figure")))
    in_month = Window.partitionBy("month")
    rank = F.row_number().over(in_month.orderBy("figure", "Code"))
    grouped = chosen.select("Code", "month", (1 + F.floor(groups * (rank - 1) / F.count("*").over(in_month))).cast("int").alias("group"))
    closes = (bars.where("AdjustmentClose > 0 and Code is not null").groupBy("Code", month)
              .agg(F.max_by("AdjustmentClose", "Date").alias("close")))
    after = closes.select("Code", F.add_months("month", -1).alias("month"), F.col("close").alias("next_close"))
    gain = F.col("next_close") / F.col("close") - 1
    return (grouped.join(closes, ["Code", "month"], "left").join(after, ["Code", "month"], "left").groupBy("month", "group")
            .agg(F.count("*").alias("companies"), F.count(gain).alias("priced"), F.avg(gain).alias("mean_return")))
