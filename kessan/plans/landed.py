"""Entry points over a landing folder.

Each function takes a session and the folder that holds the landed tables
(``api_responses``, ``web_pages``, ``workbooks``, ``calendar_requests``,
``watchlists`` as Parquet) and returns a DataFrame.  Clock values (the run
timestamp, the as-of day, cut-offs) are parameters with fixed defaults so
that runs are reproducible.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.functions import ical
from kessan.functions.dates import ts_literal
from kessan.operators import announcements as ann
from kessan.operators import calendar as cal
from kessan.operators import forecast
from kessan.operators import listings as ls
from kessan.operators import quality
from kessan.operators import quotes as q
from kessan.operators import schedule as sc
from kessan.operators import statements as st
from kessan.operators import valuation
from kessan.plans import calendar_job, feeds, ingest, publish, release
from kessan.plans import incremental as inc
from kessan.sources import datasets, links, paged_json, workbooks
from kessan.session import ensure_checkpoint_dir
from kessan.sources.landing import Landing
from kessan.streaming import announcement_events, landing_monitor as monitor, page_ingest, quote_upsert

# Default clock: the run timestamp stamped on every event.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# The company calendar's closures begin on its run's day.
COMPANY_RUN_TS = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _landing(spark: SparkSession, path: str) -> Landing:
    return Landing.load(spark, path)


def _output_root(spark: SparkSession, name: str, path: str) -> str:
    """Default output folder of a job over the landing at ``path``: below the
    shared checkpoint folder, since jobs must not write to a machine-local
    folder on a cluster.  Every landing has its own, so stored tables never mix."""
    landing = hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/kessan-output/{landing}/{name}"


# --- API pages -----------------------------------------------------------

def scan_paged_json(spark: SparkSession, path: str, dataset: str = "daily_quotes") -> DataFrame:
    """Records of one dataset as JSON text, in request, chain and array order."""
    return paged_json.scan_paged_json(_landing(spark, path).api_responses, dataset)


def page_chain_order(spark: SparkSession, path: str) -> DataFrame:
    """Position of every landed page in its request's pagination chain."""
    return paged_json.page_chain_order(_landing(spark, path).api_responses)


def duplicate_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages landed more than once, with whether all copies are identical."""
    return quality.duplicate_pages(_landing(spark, path).api_responses)


def scan_listed_info(spark: SparkSession, path: str, code: str = "", date: str = "") -> DataFrame:
    """Listed-company snapshot records, fields as text, optional code and day filters."""
    return datasets.scan_listed_info(_landing(spark, path).api_responses, code, date)


def scan_daily_quotes(spark: SparkSession, path: str, code: str = "", from_: str = "",
                      to: str = "") -> DataFrame:
    """Typed daily price bars, optional code and date-range filters."""
    return datasets.scan_daily_quotes(_landing(spark, path).api_responses, code, from_, to)


def scan_announcements(spark: SparkSession, path: str) -> DataFrame:
    """Scheduled announcement records, text as it arrived."""
    return datasets.scan_announcements(_landing(spark, path).api_responses)


def scan_market_days(spark: SparkSession, path: str, holidaydivision: str = "", from_: str = "",
                     to: str = "") -> DataFrame:
    """Market-calendar records, optional division and date-range filters."""
    return datasets.scan_market_days(_landing(spark, path).api_responses, holidaydivision, from_, to)


def scan_statements(spark: SparkSession, path: str, code: str = "", date: str = "", from_: str = "",
                    to: str = "") -> DataFrame:
    """Financial-statement records with all 107 fields as text, optional code,
    day and range filters."""
    return datasets.scan_statements(_landing(spark, path).api_responses, code, date, from_, to)


def statements_typed(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per disclosure (dates parsed, figures as numbers)."""
    return datasets.statements_typed(_landing(spark, path).api_responses)


# --- Index pages and workbooks ---------------------------------------------

def extract_links(spark: SparkSession, path: str) -> DataFrame:
    """Every anchor href of the index pages, in document order."""
    return links.extract_links(_landing(spark, path).web_pages).drop("url")


def workbook_links(spark: SparkSession, path: str) -> DataFrame:
    """Distinct absolute .xlsx URLs linked from the index pages."""
    return links.workbook_links(_landing(spark, path).web_pages)


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Typed cells of every readable workbook's first sheet."""
    return workbooks.scan_workbooks(_landing(spark, path).workbooks)


def sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Workbook data rows mapped to the announcement schema."""
    return workbooks.sheet_rows(workbooks.scan_workbooks(_landing(spark, path).workbooks))


def sheet_announcements(spark: SparkSession, path: str) -> DataFrame:
    """De-duplicated announcement rows of the linked workbooks."""
    landing = _landing(spark, path)
    return ann.sheet_announcements(landing.web_pages, landing.workbooks)


# --- Merge and events -------------------------------------------------------

def announcement_merge(spark: SparkSession, path: str) -> DataFrame:
    """API and workbook announcement rows merged by priority, first row per key."""
    landing = _landing(spark, path)
    return ann.announcement_merge(landing.api_responses, landing.web_pages, landing.workbooks)


def merged_announcement_events(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One all-day event per merged announcement with a real date."""
    return calendar_job.merged_announcement_events(_landing(spark, path), run_ts)


def rejected_dates(spark: SparkSession, path: str) -> DataFrame:
    """Announcement and closure rows skipped for an unparsable date, counted."""
    return calendar_job.rejected_dates(_landing(spark, path))


def failed_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Requests, workbooks and page fetches that failed and added no rows."""
    landing = _landing(spark, path)
    return quality.failed_inputs(landing.api_responses, landing.workbooks, landing.web_pages)


def refetch_plan(spark: SparkSession, path: str) -> DataFrame:
    """Requests to send again: their latest attempt failed."""
    return quality.refetch_plan(_landing(spark, path).api_responses)


# --- Market calendar ---------------------------------------------------------

def subscription_periods(spark: SparkSession, path: str) -> DataFrame:
    """The covered period named in each calendar request's message."""
    return cal.subscription_periods(_landing(spark, path).calendar_requests)


def market_days_with_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Each request's market days in its granted or fallback window."""
    landing = _landing(spark, path)
    return cal.market_days_with_fallback(landing.calendar_requests, landing.api_responses)


def closed_days(spark: SparkSession, path: str) -> DataFrame:
    """Distinct exchange closure days of the landed calendar."""
    return cal.closed_days(_landing(spark, path).api_responses)


def next_trading_day(spark: SparkSession, path: str) -> DataFrame:
    """Every calendar day with whether it is open and its neighbouring open days."""
    return cal.next_trading_day(_landing(spark, path).api_responses)


def closure_events_by_request(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Closure events per calendar request."""
    landing = _landing(spark, path)
    return cal.closure_events_by_request(landing.calendar_requests, landing.api_responses,
                                         ts_literal(run_ts))


def closures_in_window(spark: SparkSession, path: str, as_of=dt.date(2025, 6, 1), days: int = 365,
                       run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Closure events from as_of for a horizon of days."""
    return cal.closures_in_window(_landing(spark, path).api_responses, as_of, ts_literal(run_ts), days)


# --- The calendar job and feeds --------------------------------------------

def market_calendar_feed(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS,
                         request_id: str | None = None, output_root: str | None = None) -> DataFrame:
    """The whole job: publish the calendar with its reject and count tables
    (see ``plans.publish``) and return its events."""
    _, events = publish.publish_calendar(_landing(spark, path),
                                         output_root or _output_root(spark, "calendar", path),
                                         run_ts, request_id)
    return events


def company_calendar(spark: SparkSession, path: str, run_ts=COMPANY_RUN_TS,
                     sources: tuple[str, str] = ("api", "sheet"), output_root: str | None = None) -> DataFrame:
    """Publish the current calendar: one event per company and quarter, and a
    year of closures."""
    return publish.publish_company_calendar(_landing(spark, path), output_root or _output_root(spark, "calendar", path),
                                            run_ts, sources)


def vevent_text(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS,
                request_id: str | None = None) -> DataFrame:
    """Each calendar event rendered as an RFC 5545 VEVENT block."""
    events = calendar_job.calendar_events(_landing(spark, path), run_ts, request_id)
    return events.select("uid", ical.render_vevent(F.col("uid"), F.col("summary"),
                                                   F.col("event_date"), F.col("dtstamp")).alias("vevent"))


def watchlist_clean(spark: SparkSession, path: str) -> DataFrame:
    """Feed membership with normalised codes."""
    return feeds.watchlist_clean(_landing(spark, path).watchlists)


def watchlist_feeds(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS,
                    request_id: str | None = None) -> DataFrame:
    """Calendar events per watchlist feed."""
    return feeds.watchlist_feeds(_landing(spark, path), run_ts, request_id)


def feed_event_counts(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS,
                      request_id: str | None = None) -> DataFrame:
    """Announcement and closure events and member codes per feed."""
    landing = _landing(spark, path)
    return feeds.feed_event_counts(feeds.watchlist_feeds(landing, run_ts, request_id),
                                   landing.watchlists)


# Default cut-offs of the calendar releases.
DEFAULT_RELEASES = [dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                    dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)]


def calendar_release(spark: SparkSession, path: str, cutoffs=None, request_id: str | None = None,
                     output_root: str | None = None) -> DataFrame:
    """Publish all watchlist calendars as of each cut-off, all files or none."""
    return release.calendar_release(_landing(spark, path), cutoffs or DEFAULT_RELEASES,
                                    output_root or _output_root(spark, "releases", path), request_id)


def calendar_files(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS,
                   request_id: str | None = None, output_root: str | None = None) -> DataFrame:
    """Write one .ics file per feed and return the events read back."""
    root = output_root or _output_root(spark, "calendar_files", path)
    return feeds.calendar_files(_landing(spark, path), run_ts, root, request_id)


# --- Daily quotes -------------------------------------------------------------

def quotes_latest(spark: SparkSession, path: str) -> DataFrame:
    """The most recently fetched bar per code and day."""
    return q.quotes_latest(_landing(spark, path).api_responses)


def quote_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Bars whose values changed between fetches."""
    return q.quote_revisions(_landing(spark, path).api_responses)


def quote_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Each validation rule a latest bar breaks."""
    return q.quote_anomalies(q.quotes_latest(_landing(spark, path).api_responses))


def split_events(spark: SparkSession, path: str) -> DataFrame:
    """Days on which a code's adjustment factor is not 1."""
    return q.split_events(q.quotes_latest(_landing(spark, path).api_responses))


def daily_returns(spark: SparkSession, path: str) -> DataFrame:
    """Close-to-close returns on adjusted closes."""
    return q.daily_returns(q.quotes_latest(_landing(spark, path).api_responses))


def adjustment_consistency(spark: SparkSession, path: str) -> DataFrame:
    """Bars whose adjusted close disagrees with close times later factors."""
    return q.adjustment_consistency(q.quotes_latest(_landing(spark, path).api_responses))


def approx_distinct_codes_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Estimated number of quoted codes per day."""
    return q.approx_distinct_codes_per_day(_landing(spark, path).api_responses)


def quotes_on_closed_days(spark: SparkSession, path: str) -> DataFrame:
    """Bars dated on a closed or unknown day."""
    responses = _landing(spark, path).api_responses
    return q.quotes_on_closed_days(q.quotes_latest(responses), cal.market_days(responses))


def missing_quote_days(spark: SparkSession, path: str) -> DataFrame:
    """Open days inside each code's quoted range without a bar."""
    responses = _landing(spark, path).api_responses
    return q.missing_quote_days(q.quotes_latest(responses), cal.market_days(responses))


def daily_market_turnover(spark: SparkSession, path: str) -> DataFrame:
    """Traded value and traded codes per day and market segment."""
    responses = _landing(spark, path).api_responses
    return ls.daily_market_turnover(q.quotes_latest(responses), ls.snapshots(responses))


def approx_turnover_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 95th percentile of traded value per segment and month."""
    responses = _landing(spark, path).api_responses
    return ls.approx_turnover_quantiles(q.quotes_latest(responses), ls.snapshots(responses))


# --- Listings -----------------------------------------------------------------

def listing_latest(spark: SparkSession, path: str) -> DataFrame:
    """Each company's record from its latest snapshot."""
    return ls.listing_latest(ls.snapshots(_landing(spark, path).api_responses))


def listing_changes(spark: SparkSession, path: str) -> DataFrame:
    """Attribute changes between consecutive snapshots."""
    return ls.listing_changes(ls.snapshots(_landing(spark, path).api_responses))


def new_and_delisted_codes(spark: SparkSession, path: str) -> DataFrame:
    """Codes appearing on or disappearing from each snapshot day."""
    return ls.new_and_delisted_codes(ls.snapshots(_landing(spark, path).api_responses))


def sector_membership_counts(spark: SparkSession, path: str) -> DataFrame:
    """Listed companies per snapshot, sector and market segment."""
    return ls.sector_membership_counts(ls.snapshots(_landing(spark, path).api_responses))


# --- Statements ---------------------------------------------------------------

def statements_latest_per_period(spark: SparkSession, path: str) -> DataFrame:
    """The latest disclosure per company, period type and fiscal year."""
    return st.statements_latest_per_period(datasets.statements_typed(_landing(spark, path).api_responses))


def quarterly_results(spark: SparkSession, path: str) -> DataFrame:
    """Results of each single quarter and their growth on the year before."""
    return st.quarterly_results(datasets.statements_typed(_landing(spark, path).api_responses))


def daily_valuation(spark: SparkSession, path: str) -> DataFrame:
    """Market value and price ratios per company and day, from what was known by then."""
    responses = _landing(spark, path).api_responses
    return valuation.daily_valuation(q.quotes_latest(responses), datasets.statements_typed(responses))


def earnings_reaction(spark: SparkSession, path: str) -> DataFrame:
    """Share-price returns around disclosures of results, against the market's."""
    responses = _landing(spark, path).api_responses
    return valuation.earnings_reaction(q.quotes_latest(responses), datasets.statements_typed(responses))


def results_surprise(spark: SparkSession, path: str) -> DataFrame:
    """How far full-year results beat or missed the company's own last forecast."""
    return st.results_surprise(datasets.statements_typed(_landing(spark, path).api_responses))


def sector_indices(spark: SparkSession, path: str) -> DataFrame:
    """Daily indices of the whole market and of every sector, weighted by market value."""
    responses = _landing(spark, path).api_responses
    bars = q.quotes_latest(responses)
    return valuation.sector_indices(q.daily_returns(bars), valuation.daily_valuation(bars, datasets.statements_typed(responses)),
                                    ls.snapshots(responses))


def factor_portfolios(spark: SparkSession, path: str, figure: str = "price_to_book", groups: int = 5) -> DataFrame:
    """Next-month returns of companies grouped by a valuation figure."""
    responses = _landing(spark, path).api_responses
    bars = q.quotes_latest(responses)
    return valuation.factor_portfolios(bars, valuation.daily_valuation(bars, datasets.statements_typed(responses)), figure, groups)


def forecast_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Full-year forecast changes between successive disclosures."""
    return st.forecast_revisions(datasets.statements_typed(_landing(spark, path).api_responses))


def disclosure_lag(spark: SparkSession, path: str) -> DataFrame:
    """Days from period end to disclosure, per company and period type."""
    return st.disclosure_lag(datasets.statements_typed(_landing(spark, path).api_responses))


def announcement_vs_disclosure(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Each scheduled announcement checked against actual disclosures."""
    landing = _landing(spark, path)
    events = calendar_job.merged_announcement_events(landing, run_ts)
    return st.announcement_vs_disclosure(events, datasets.statements_typed(landing.api_responses))


# --- Schedule analyses ----------------------------------------------------------

def announcement_reschedules(spark: SparkSession, path: str) -> DataFrame:
    """Announcements whose date moved between successive schedule fetches."""
    return sc.announcement_reschedules(datasets.scan_announcements(_landing(spark, path).api_responses))


def peak_announcement_days(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The ten days with the most announcement events."""
    return sc.peak_announcement_days(calendar_job.merged_announcement_events(_landing(spark, path), run_ts))


def announcements_by_sector_day(spark: SparkSession, path: str) -> DataFrame:
    """Scheduled announcements per day and sector."""
    landing = _landing(spark, path)
    return sc.announcements_by_sector_day(
        ann.announcement_merge(landing.api_responses, landing.web_pages, landing.workbooks))


def unlisted_announcement_codes(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Event codes found in no listing snapshot."""
    landing = _landing(spark, path)
    events = calendar_job.merged_announcement_events(landing, run_ts)
    return sc.unlisted_announcement_codes(events, datasets.scan_listed_info(landing.api_responses))


def code_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Workbook codes mapped to the API's code form."""
    landing = _landing(spark, path)
    sheet = ann.sheet_announcements(landing.web_pages, landing.workbooks)
    known = datasets.scan_listed_info(landing.api_responses).select("Code").unionByName(
        datasets.scan_announcements(landing.api_responses).select("Code"))
    return sc.code_crosswalk(sheet, known)


def duplicate_company_events(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Companies with two events on one day under two code forms."""
    return sc.duplicate_company_events(calendar_job.merged_announcement_events(_landing(spark, path), run_ts))


def announcements_on_closed_days(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Announcement events scheduled on a closed day."""
    landing = _landing(spark, path)
    events = calendar_job.merged_announcement_events(landing, run_ts)
    return sc.announcements_on_closed_days(events, cal.next_trading_day(landing.api_responses))


def upcoming_announcements(spark: SparkSession, path: str, as_of=dt.date(2025, 8, 1), horizon: int = 14,
                           run_ts=DEFAULT_RUN_TS, request_id: str | None = None) -> DataFrame:
    """Per feed, the announcements due within the horizon from as_of."""
    rows = feeds.watchlist_feeds(_landing(spark, path), run_ts, request_id)
    return sc.upcoming_announcements(rows, as_of, horizon)


# --- Ingest, stores and diffs ---------------------------------------------------

# Default cut-offs for run-to-run comparisons, within the landing period.
DEFAULT_EARLIER = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
DEFAULT_LATER = dt.datetime(2026, 7, 31, tzinfo=dt.timezone.utc)
DEFAULT_RUNS = [dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc),
                dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc),
                dt.datetime(2026, 7, 31, tzinfo=dt.timezone.utc)]


def ingest_counts(spark: SparkSession, path: str) -> DataFrame:
    """Links per page, rows per workbook and rows kept after merging."""
    return ingest.ingest_counts(_landing(spark, path))


def ingest_api_datasets(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Write the five datasets and rejected requests; return per-dataset counts."""
    return ingest.ingest_api_datasets(_landing(spark, path),
                                      output_root or _output_root(spark, "api_datasets", path))


def quotes_upsert(spark: SparkSession, path: str, output_root: str | None = None,
                  batch_days: list | None = None) -> DataFrame:
    """Merge quote batches into the stored quotes table and return it."""
    return inc.quotes_upsert(_landing(spark, path), output_root or _output_root(spark, "quotes", path),
                             batch_days)


def price_bars(spark: SparkSession, path: str, code: str = "", from_: str = "", to: str = "",
               output_root: str | None = None) -> DataFrame:
    """Weekly and monthly price bars of one code or all, from a stored table of daily bars."""
    return inc.price_bars(_landing(spark, path), output_root or _output_root(spark, "price-bars", path), code, from_, to)


def calendar_refresh_diff(spark: SparkSession, path: str, t1=DEFAULT_EARLIER, t2=DEFAULT_LATER,
                          run_ts=DEFAULT_RUN_TS, request_id: str | None = None) -> DataFrame:
    """Events added, removed or changed between two cut-offs."""
    return inc.calendar_refresh_diff(_landing(spark, path), t1, t2, run_ts, request_id)


def changed_feeds(spark: SparkSession, path: str, t1=DEFAULT_EARLIER, t2=DEFAULT_LATER,
                  run_ts=DEFAULT_RUN_TS, request_id: str | None = None,
                  output_root: str | None = None) -> DataFrame:
    """Feeds whose content changed between two cut-offs; their files are rewritten."""
    return inc.changed_feeds(_landing(spark, path), t1, t2, run_ts,
                             output_root or _output_root(spark, "calendar_files", path), request_id)


def event_store_merge(spark: SparkSession, path: str, cutoffs=None, request_id: str | None = None,
                      output_root: str | None = None) -> DataFrame:
    """Merge calendar runs at each cut-off into the stored event table."""
    return inc.event_store_merge(_landing(spark, path), cutoffs or DEFAULT_RUNS,
                                 output_root or _output_root(spark, "event_store", path), request_id)


def listing_history_scd2(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Merge listing history into the stored dimension table and return it."""
    return inc.listing_history_scd2(_landing(spark, path), output_root or _output_root(spark, "listings", path))


# --- Streams --------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str, path: str, output_root: str | None) -> tuple[str, str]:
    root = output_root or _output_root(spark, name, path)
    return f"{root}/tables", f"{root}/checkpoint"


def streaming_page_ingest(spark: SparkSession, path: str, output_root: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Ingest the landed page files as a stream and return the emitted records.

    ``source`` is the folder or glob the stream watches (by default the
    landing's ``api_responses`` files); a later call with the same
    ``output_root`` resumes from its checkpoint.
    """
    tables, checkpoint = _stream_folders(spark, "page_stream", path, output_root)
    page_ingest.run_page_ingest(spark, source or f"{path.rstrip('/')}/api_responses*.parquet",
                                tables, checkpoint)
    return page_ingest.read_records(spark, tables)


def landing_monitor(spark: SparkSession, path: str, wait: dt.timedelta = dt.timedelta(hours=1),
                    output_root: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Which requests are good, rejected, waiting for pages or stalled, as pages land."""
    tables, checkpoint = _stream_folders(spark, "landing-monitor", path, output_root)
    monitor.run_landing_monitor(spark, source or f"{path.rstrip('/')}/api_responses*.parquet", tables, checkpoint,
                                max_files_per_trigger)
    return monitor.read_monitor(spark, tables, wait)


def streaming_quote_upsert(spark: SparkSession, path: str, output_root: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Keep the stored quotes table current from a stream of landed pages."""
    tables, checkpoint = _stream_folders(spark, "quote_stream", path, output_root)
    return quote_upsert.run_quote_upsert(spark, source or f"{path.rstrip('/')}/api_responses*.parquet",
                                         tables, checkpoint)


def predict_announcement_date(spark: SparkSession, path: str, as_of=dt.date(2026, 6, 1),
                              run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Forecast next announcement days of companies with no scheduled event
    on or after ``as_of``, from their past disclosure days."""
    landing = _landing(spark, path)
    events = calendar_job.merged_announcement_events(landing, run_ts)
    scheduled = events.filter(F.col("event_date") >= F.lit(as_of).cast("date")).select("code")
    return forecast.predict_announcement_dates(datasets.statements_typed(landing.api_responses),
                                               scheduled, as_of)


def streaming_announcement_events(spark: SparkSession, path: str, run_ts=DEFAULT_RUN_TS,
                                  output_root: str | None = None) -> DataFrame:
    """Announcement events kept current from streams of API pages, index
    pages and workbooks landing under ``path``."""
    tables, checkpoint = _stream_folders(spark, "announcement_stream", path, output_root)
    base = path.rstrip("/")
    return announcement_events.run_announcement_events(
        spark, f"{base}/api_responses*.parquet", f"{base}/web_pages*.parquet",
        f"{base}/workbooks*.parquet", tables, checkpoint, run_ts)
