"""Typed scans of the five API datasets.

Each scan reads the records of fully good requests (see ``paged_json``),
keeps their position columns so callers can order and de-duplicate them,
and applies the optional equality and range filters the service accepts as
request parameters.  Nothing is de-duplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessan import schemas as S
from kessan.functions.dates import as_date, parse_ymd
from kessan.functions.numbers import to_integer, to_number
from kessan.sources.paged_json import explode_records


def _typed_records(responses: DataFrame, dataset: str, fields: list[str], *conditions: str) -> DataFrame:
    """Records with each field as text.  With a condition they are not written for others first."""
    records = explode_records(responses, dataset, S.string_struct(fields), reuse=not any(conditions))
    return records.select(*[F.col("record")[f].alias(f) for f in fields], *S.POSITION_COLUMNS)


def scan_listed_info(responses: DataFrame, code: str = "", date: str = "") -> DataFrame:
    """Listed-company snapshot records, every field as the text given."""
    df = _typed_records(responses, "listed_info", S.LISTED_INFO_FIELDS, code, date)
    if code:
        df = df.filter(F.col("Code") == code)
    if date:
        df = df.filter(F.col("Date") == date)
    return df


def scan_daily_quotes(responses: DataFrame, code: str = "", from_: str = "", to: str = "") -> DataFrame:
    """Daily price bars: ``Code`` text, 14 numbers (bad input is null), ``Date``."""
    raw = _typed_records(responses, "daily_quotes", S.DAILY_QUOTE_FIELDS, code, from_, to)
    df = raw.select(
        "Code", *[to_number(F.col(f)).alias(f) for f in S.QUOTE_NUMBER_FIELDS],
        parse_ymd(F.col("Date")).alias("Date"), *S.POSITION_COLUMNS)
    if code:
        df = df.filter(F.col("Code") == code)
    if from_:
        df = df.filter(F.col("Date") >= F.lit(as_date(from_)))
    if to:
        df = df.filter(F.col("Date") <= F.lit(as_date(to)))
    return df


def scan_announcements(responses: DataFrame) -> DataFrame:
    """Scheduled announcement records, text exactly as it arrived."""
    return _typed_records(responses, "announcement", S.ANNOUNCEMENT_FIELDS)


def scan_statements(responses: DataFrame, code: str = "", date: str = "",
                    from_: str = "", to: str = "") -> DataFrame:
    """Financial-statement disclosures, all 107 fields as text."""
    df = _typed_records(responses, "statements", S.STATEMENT_FIELDS, code, date, from_, to)
    if code:
        df = df.filter(F.col("LocalCode") == code)
    if date:
        df = df.filter(F.col("DisclosedDate") == date)
    disclosed = parse_ymd(F.col("DisclosedDate"))
    if from_:
        df = df.filter(disclosed >= F.lit(as_date(from_)))
    if to:
        df = df.filter(disclosed <= F.lit(as_date(to)))
    return df


def statements_typed(responses: DataFrame) -> DataFrame:
    """One row per disclosure, with dates parsed and figures as doubles.

    A disclosure fetched more than once (``DisclosureNumber`` repeated) keeps
    the most recently fetched copy; ties go to the greater request id, then
    the earlier page and item.  Records without a number are kept as they are.
    """
    raw = scan_statements(responses)
    order = F.struct(F.col("fetched_at"), F.col("request_id"),
                     (-F.col("page_index")).alias("p"), (-F.col("item_no")).alias("i"))
    payload = F.struct(*[F.col(f) for f in S.STATEMENT_FIELDS], *S.POSITION_COLUMNS)
    numbered = (raw.filter(F.col("DisclosureNumber").isNotNull())
                .groupBy("DisclosureNumber")
                .agg(F.max_by(payload, order).alias("r"))
                .select("r.*"))
    unnumbered = raw.filter(F.col("DisclosureNumber").isNull())
    df = numbered.unionByName(unnumbered)
    return df.select(
        *[parse_ymd(F.col(f)).alias(f) if f in S.STATEMENT_DATE_FIELDS
          else (to_number(F.col(f)).alias(f) if f in S.STATEMENT_NUMBER_FIELDS else F.col(f))
          for f in S.STATEMENT_FIELDS],
        *S.POSITION_COLUMNS)


# A JSON boolean literal for IsTradingDay in a record's text.
TRADING_FLAG_PATTERN = r'"IsTradingDay"\s*:\s*(true|false)\b'


def scan_market_days(responses: DataFrame, holidaydivision: str = "",
                     from_: str = "", to: str = "") -> DataFrame:
    """Market-calendar records.

    ``HolidayDivision`` is text (a JSON integer gives its digits).
    ``IsTradingDay`` is a boolean only when the record holds a JSON boolean;
    a string such as ``"true"`` gives null.  The calendar is a small,
    non-growing dataset, so records are parsed from their JSON text.
    """
    records = explode_records(responses, "market_days", reuse=not (holidaydivision or from_ or to))
    fields = F.from_json(F.col("record"), S.string_struct(S.MARKET_DAY_FIELDS))
    flag = F.regexp_extract(F.col("record"), TRADING_FLAG_PATTERN, 1)
    df = records.select(
        fields["Date"].alias("Date"), fields["HolidayDivision"].alias("HolidayDivision"),
        F.when(flag == "true", True).when(flag == "false", False)
         .cast(T.BooleanType()).alias("IsTradingDay"),
        fields["MarketCode"].alias("MarketCode"), *S.POSITION_COLUMNS)
    if holidaydivision:
        df = df.filter(F.col("HolidayDivision") == holidaydivision)
    parsed = parse_ymd(F.col("Date"))
    if from_:
        df = df.filter(parsed >= F.lit(as_date(from_)))
    if to:
        df = df.filter(parsed <= F.lit(as_date(to)))
    return df


def is_closed_record(division: "F.Column", trading: "F.Column") -> "F.Column":
    """A calendar record marks a closure when its division, read as an
    integer, is 0 (missing or non-integer counts as 1) or its trading flag
    is false (missing counts as true)."""
    return (F.coalesce(to_integer(division), F.lit(1)) == 0) | ~F.coalesce(trading, F.lit(True))
