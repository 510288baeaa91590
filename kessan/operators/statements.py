"""Financial disclosures: latest per period, forecast revisions, lags, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.operators.dedup import keep_latest

LATEST_COLUMNS = ["LocalCode", "TypeOfCurrentPeriod", "CurrentFiscalYearEndDate", "DisclosureNumber",
                  "DisclosedDate", "TypeOfDocument", "NetSales", "OperatingProfit", "Profit",
                  "ForecastNetSales"]
FORECAST_FIELDS = ["ForecastNetSales", "ForecastOperatingProfit", "ForecastProfit",
                   "ForecastEarningsPerShare"]
# What the document type of a disclosure of results contains, and its periods in order.
RESULTS = "FinancialStatements"
PERIODS = ["1Q", "2Q", "3Q", "FY"]


def statements_latest_per_period(statements: DataFrame) -> DataFrame:
    """The latest disclosure per company, period type and fiscal year end
    (latest date, then time text, then greatest disclosure number)."""
    rows = statements.select(*LATEST_COLUMNS, "DisclosedTime")
    kept = keep_latest(rows, ["LocalCode", "TypeOfCurrentPeriod", "CurrentFiscalYearEndDate"],
                       [F.col("DisclosedDate"), F.col("DisclosedTime"), F.col("DisclosureNumber")])
    return kept.select(*LATEST_COLUMNS)


def quarterly_results(statements: DataFrame) -> DataFrame:
    """Results of single quarters, from disclosures that sum up the fiscal year so far,
    and their growth on the same quarter a year before.

    The latest disclosure of a company, fiscal year and period counts.  A quarter
    is its total less that of the period before; growth on nothing or a loss is null.
    """
    figures = {"sales": "NetSales", "operating_profit": "OperatingProfit", "profit": "Profit"}
    year = ["LocalCode", "CurrentFiscalYearEndDate"]
    rows = (statements.where(F.col("TypeOfDocument").contains(RESULTS) & F.col("TypeOfCurrentPeriod").isin(PERIODS)
                             & F.col("LocalCode").isNotNull() & F.col("CurrentFiscalYearEndDate").isNotNull())
            .select(*year, "TypeOfCurrentPeriod", "DisclosedDate", "DisclosedTime", "DisclosureNumber", *figures.values()))
    latest = keep_latest(rows, [*year, "TypeOfCurrentPeriod"],
                         [F.col("DisclosedDate"), F.col("DisclosedTime"), F.col("DisclosureNumber")])
    quarter = F.array_position(F.array(*map(F.lit, PERIODS)), F.col("TypeOfCurrentPeriod"))
    before = Window.partitionBy(*year).orderBy("quarter").rangeBetween(-1, -1)
    ended = F.year("CurrentFiscalYearEndDate") * 12 + F.month("CurrentFiscalYearEndDate")
    single = (latest.withColumn("quarter", quarter.cast("int"))
              .select(*year, "TypeOfCurrentPeriod", ended.alias("ended"),
                      *(F.when(F.col("quarter") == 1, F.col(total)).otherwise(F.col(total) - F.max(total).over(before))
                        .alias(name) for name, total in figures.items())))
    last_end = F.max("CurrentFiscalYearEndDate").over(Window.partitionBy("LocalCode", "ended"))
    year_before = (single.withColumn("last_end", last_end).where("CurrentFiscalYearEndDate = last_end")
                   .select("LocalCode", "TypeOfCurrentPeriod", (F.col("ended") + 12).alias("ended"),
                           F.col("sales").alias("old_sales"), F.col("profit").alias("old_profit")))
    growth = lambda name: F.when(F.col(f"old_{name}") > 0, F.col(name) / F.col(f"old_{name}") - 1).alias(f"{name}_growth")
    return (single.join(year_before, ["LocalCode", "TypeOfCurrentPeriod", "ended"], "left")
            .select(*year, "TypeOfCurrentPeriod", *figures, growth("sales"), growth("profit")))


def results_surprise(statements: DataFrame) -> DataFrame:
    """How far full-year results beat the company's own last forecasts, as a share of these.

    A forecast is the last one given in any earlier disclosure for the same fiscal year;
    those of the results' own disclosure do not count.  A smaller loss than forecast is
    a positive surprise; nothing is said about a forecast of 0.
    """
    figures = {"sales": "NetSales", "operating_profit": "OperatingProfit", "profit": "Profit"}
    earlier = (Window.partitionBy("LocalCode", "CurrentFiscalYearEndDate")
               .orderBy("DisclosedDate", "DisclosedTime", "DisclosureNumber").rowsBetween(Window.unboundedPreceding, -1))
    rows = statements.where("LocalCode is not null and DisclosedDate is not null and CurrentFiscalYearEndDate is not null").select(
        "*", *(F.last(f"Forecast{total}", ignorenulls=True).over(earlier).alias(f"{name}_forecast") for name, total in figures.items()))
    surprise = lambda name: F.when(F.col(f"{name}_forecast") != 0, (F.col(figures[name]) - F.col(f"{name}_forecast"))
                                   / F.abs(f"{name}_forecast")).alias(f"{name}_surprise")
    return (rows.where(F.col("TypeOfDocument").contains(RESULTS) & (F.col("TypeOfCurrentPeriod") == "FY"))
            .select("DisclosureNumber", "LocalCode", "CurrentFiscalYearEndDate", "DisclosedDate",
                    *(column for name in figures for column in (f"{name}_forecast", surprise(name)))))


def forecast_revisions(statements: DataFrame) -> DataFrame:
    """Changes in full-year forecasts between successive disclosures of one
    company and fiscal year."""
    w = Window.partitionBy("LocalCode", "CurrentFiscalYearEndDate").orderBy(
        "DisclosedDate", "DisclosedTime", "DisclosureNumber")
    rows = statements.select(
        "DisclosureNumber", "LocalCode", "CurrentFiscalYearEndDate",
        F.lag("DisclosureNumber").over(w).alias("prev_disclosure_number"),
        F.row_number().over(w).alias("rn"),
        *[F.col(f) for f in FORECAST_FIELDS],
        *[F.lag(f).over(w).alias(f"prev_{f}") for f in FORECAST_FIELDS])
    changes = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"prev_{f}").alias("old_value"),
                                 F.col(f).alias("new_value")) for f in FORECAST_FIELDS])
    exploded = rows.filter(F.col("rn") > 1).select(
        "DisclosureNumber", "LocalCode", "CurrentFiscalYearEndDate", "prev_disclosure_number",
        F.explode(changes).alias("c"))
    return (exploded.filter(F.col("c.old_value").isNotNull() & F.col("c.new_value").isNotNull()
                            & (F.col("c.old_value") != F.col("c.new_value")))
            .select("DisclosureNumber", "c.field", "LocalCode", "CurrentFiscalYearEndDate",
                    "prev_disclosure_number", "c.old_value", "c.new_value",
                    F.when(F.col("c.old_value") != 0, F.col("c.new_value") / F.col("c.old_value") - 1)
                    .alias("change_ratio")))


def disclosure_lag(statements: DataFrame) -> DataFrame:
    rows = statements.filter(F.col("DisclosedDate").isNotNull() & F.col("CurrentPeriodEndDate").isNotNull()
                             & F.col("LocalCode").isNotNull())
    lag = F.datediff("DisclosedDate", "CurrentPeriodEndDate")
    return rows.groupBy("LocalCode", "TypeOfCurrentPeriod").agg(
        F.count(F.lit(1)).alias("disclosures"), F.avg(lag).alias("avg_lag"),
        F.max(lag).cast("int").alias("max_lag"))


def announcement_vs_disclosure(events: DataFrame, statements: DataFrame, window_days: int = 30) -> DataFrame:
    """Whether each announcement was disclosed on the day, nearby, or not at all.

    Candidates meet on the code and a stretch of days as long as the window, of
    which a disclosure touches one or two; events and disclosures of a code that
    lie further apart are never paired.
    """
    stretch = lambda day: F.floor(day / (2 * window_days + 1))
    disc = (statements.filter(F.col("DisclosedDate").isNotNull() & F.col("LocalCode").isNotNull())
            .select(F.col("LocalCode").alias("code"), "DisclosedDate").distinct())
    disclosed = F.unix_date("DisclosedDate")
    spread = disc.select(F.col("code").alias("of_code"), "DisclosedDate", F.explode(
        F.sequence(stretch(disclosed - window_days), stretch(disclosed + window_days))).alias("stretch"))
    distance = F.abs(F.datediff("DisclosedDate", "event_date"))
    cand = events.select("uid", "code", "event_date").join(
        spread, (F.col("code") == F.col("of_code")) & (stretch(F.unix_date("event_date")) == F.col("stretch"))
        & (distance <= window_days), "left")
    best = cand.groupBy("uid", "code", "event_date").agg(
        F.min_by("DisclosedDate", F.struct(distance, F.col("DisclosedDate"))).alias("nearest_date"),
        F.bool_or(F.col("DisclosedDate") == F.col("event_date")).alias("on_day"))
    return best.select(
        "uid", "code", "event_date",
        F.when(F.coalesce("on_day", F.lit(False)), "on_date")
        .when(F.col("nearest_date").isNotNull(), "other_date").otherwise("none").alias("status"),
        "nearest_date")
