"""Paged JSON responses: chain recovery, request validation and records.

A request is fetched page by page; each good page body is
``{"<array>": [records], "pagination_key": "k"}`` and the next page's URL
carries ``pagination_key=k``.  Landed pages can be failed, cut short, landed
twice or missing their page number, so a request is accepted only when its
pages form one complete chain of good pages.

Chains are ranked by pointer jumping: every page points at its predecessor
and each round doubles the distance covered, so a chain of n pages needs
about log2(n) rounds of a join on unique page keys.  No request is ever
gathered into one task, however many pages it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessan.functions.urls import query_param
from kessan.sources.memo import known, materialize, memoized

# Name of the record array in the body of each dataset.
ARRAY_NAMES = {
    "daily_quotes": "daily_quotes",
    "statements": "statements",
    "listed_info": "info",
    "announcement": "announcement",
    "market_days": "market_days",
}

CORRUPT = "_corrupt"
PAGE_KEYS = ["request_id", "url"]
PAGE_VERSION = ["dataset", "page_no", "status", "fetched_at", "body_hash", "body_null"]


def _body_schema(array_name: str, element: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("pagination_key", T.StringType()),
        T.StructField(array_name, T.ArrayType(element)),
        T.StructField(CORRUPT, T.StringType()),
    ])


def parse_body(body: Column, dataset: str, element: T.DataType = T.StringType()) -> Column:
    """Parse a page body with its record array typed as ``element``.

    With string elements each record keeps its JSON text.  Malformed JSON,
    a top-level value that is not an object and an array field of the wrong
    type all land in the corrupt-record field.
    """
    return F.from_json(body, _body_schema(ARRAY_NAMES[dataset], element),
                       {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def _all_arrays_schema() -> T.StructType:
    fields = [T.StructField("pagination_key", T.StringType())]
    fields += [T.StructField(name, T.ArrayType(T.StringType())) for name in sorted(set(ARRAY_NAMES.values()))]
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def _any_dataset_ok(parsed: Column, dataset: Column) -> Column:
    """Whether a body parsed with every dataset's array holds its own one."""
    ok = F.lit(False)
    for name, array in ARRAY_NAMES.items():
        ok = F.when(dataset == name, parsed[array].isNotNull()).otherwise(ok)
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & ok


def page_facts(responses: DataFrame, dataset: str | None = None) -> DataFrame:
    """What the checks need to know of each landed row; its body is parsed once and left behind.

    ``ok`` is true when the page has status 200 and a body holding its
    dataset's array; ``next_key`` is the body's pagination key of a good page
    and ``url_key`` the key that the page was asked for with.
    """
    rows = responses
    if dataset is not None:
        rows = rows.filter(F.col("dataset") == dataset)
        parsed = parse_body(F.col("body"), dataset)
    else:
        parsed = F.from_json(F.col("body"), _all_arrays_schema(),
                             {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    # Parse once; the next projection reads fields of the parsed struct.
    rows = rows.select("request_id", "url", "dataset", "page_no", "status", "fetched_at",
                       F.xxhash64("body").alias("body_hash"),
                       F.col("body").isNull().alias("body_null"), parsed.alias("p"))
    p = F.col("p")
    if dataset is not None:
        array_ok = p.isNotNull() & p[CORRUPT].isNull() & p[ARRAY_NAMES[dataset]].isNotNull()
    else:
        array_ok = _any_dataset_ok(p, F.col("dataset"))
    status_ok = F.col("status") == 200
    return rows.select(
        "request_id", "url", "dataset", "page_no", "status", "fetched_at", "body_hash", "body_null",
        (status_ok & array_ok).alias("ok"),
        status_ok.alias("status_ok"),
        F.when(status_ok & array_ok, p["pagination_key"]).alias("next_key"),
        query_param(F.col("url"), "pagination_key").alias("url_key"),
    )


def page_summaries(responses: DataFrame, dataset: str | None = None) -> DataFrame:
    """``page_facts`` of each distinct landed page ``(request_id, url)``; ``variants`` counts
    distinct versions of the page (identical copies count once)."""
    version = F.struct(*PAGE_VERSION)
    return page_facts(responses, dataset).groupBy(*PAGE_KEYS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("variants"),
        F.first("dataset").alias("dataset"),
        F.min("page_no").alias("page_no"),
        F.min("fetched_at").alias("fetched_at"),
        F.bool_and("ok").alias("ok"),
        F.bool_and("status_ok").alias("status_ok"),
        F.min("next_key").alias("next_key"),
        F.first("url_key", ignorenulls=True).alias("url_key"),
    )


def chain_positions(nodes: DataFrame, release: list | None = None) -> DataFrame:
    """1-based position of every page in its request's chain.

    ``nodes`` holds one row per page with ``request_id, url, url_key,
    next_key, fetched_at, page_no``.  The head is the page whose URL has no
    pagination key; the page whose URL key is k follows the page whose
    ``next_key`` is k.  Pages not reachable from a head (behind a broken
    link or in a cycle) get a null position.

    Most pages are placed by one ordered pass: pages of a request are sorted
    by landing time (then page number and URL) and each link is checked
    against its neighbour.  While the links hold, and no key repeats in the
    request, landing order is chain order and the rank is the position.
    Pages of other requests are ranked by pointer jumping: each round doubles the distance
    a page's pointer covers, so a chain of n pages needs about log2(n)
    rounds of a join on unique page keys, and no request is ever gathered
    into one task.  Every round is written to the shared checkpoint folder, which
    keeps plans flat.
    Cached frames are appended to ``release`` for the caller to unpersist
    once the result is written.
    """
    release = release if release is not None else []
    nodes = nodes.select("request_id", "url", "url_key", "next_key", "fetched_at", "page_no")
    w = Window.partitionBy("request_id").orderBy("fetched_at", "page_no", "url")
    rn = F.row_number().over(w)
    link_ok = F.when(rn == 1, F.col("url_key").isNull()).otherwise(
        F.col("url_key").isNotNull() & (F.col("url_key") == F.lag("next_key").over(w)))
    ranked = nodes.select("*", rn.alias("rn"), link_ok.alias("link_ok"))
    ranked = ranked.select(
        "*", F.min(F.col("link_ok").cast("int"))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("prefix_ok"))
    keys = nodes.groupBy("request_id").agg(
        (F.count_distinct("url_key") + F.count_if(F.col("url_key").isNull())
         == F.count(F.lit(1))).alias("unique_url"),
        (F.count_distinct("next_key") == F.count("next_key")).alias("unique_next"))
    ranked = ranked.join(keys, "request_id").withColumn(
        "settled", (F.col("prefix_ok") == 1) & F.col("unique_url") & F.col("unique_next")).persist()
    release.append(ranked)
    # A page whose predecessor sits on the proven prefix is placed right after
    # it; everything else needs link following.
    open_nodes = ranked.filter(~F.col("settled"))
    # The links of the whole request are followed, so its full length sets the rounds.
    longest = (ranked.groupBy("request_id").agg(F.count("*").alias("pages"), F.bool_and("settled").alias("settled"))
               .filter(~F.col("settled")).agg(F.max("pages")).first()[0])
    settled = ranked.filter("settled").select(
        "request_id", "url", F.col("rn").cast("int").alias("position"))
    if not longest:
        return settled
    open_requests = open_nodes.select("request_id").distinct()
    whole = ranked.join(open_requests, "request_id", "left_semi").select(
        "request_id", "url", "url_key", "next_key")
    preds = (whole.filter(F.col("next_key").isNotNull())
             .groupBy("request_id", F.col("next_key").alias("url_key"))
             .agg(F.min("url").alias("pred_url")))
    state = (whole.join(preds, ["request_id", "url_key"], "left")
             .select(
                 "request_id", "url",
                 F.when(F.col("url_key").isNotNull(), F.col("pred_url")).alias("ptr"),
                 F.when(F.col("url_key").isNull(), 0).otherwise(1).alias("dist"),
                 (F.col("url_key").isNull() | F.col("pred_url").isNull()).alias("done"),
                 F.col("url_key").isNull().alias("reach")))
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    state = materialize(state)
    for _ in range(rounds):
        target = state.select(
            "request_id", F.col("url").alias("ptr"), F.col("ptr").alias("ptr2"),
            F.col("dist").alias("dist2"), F.col("done").alias("done2"),
            F.col("reach").alias("reach2"))
        moved = (state.filter(~F.col("done"))
                 .join(target, ["request_id", "ptr"], "left")
                 .select("request_id", "url",
                         F.col("ptr2").alias("ptr"),
                         (F.col("dist") + F.col("dist2")).alias("dist"),
                         F.coalesce("done2", F.lit(True)).alias("done"),
                         F.coalesce("reach2", F.lit(False)).alias("reach")))
        state = materialize(state.filter(F.col("done")).unionByName(moved))
    # Whatever is still open after enough doublings to cover the longest
    # request sits in or behind a cycle: it is unreachable.
    followed = state.select(
        "request_id", "url",
        F.when(F.col("done") & F.col("reach"), F.col("dist") + 1).cast("int").alias("position"))
    settled_requests = ranked.join(open_requests, "request_id", "left_anti").filter("settled")
    return settled_requests.select(
        "request_id", "url", F.col("rn").cast("int").alias("position")).unionByName(followed)


def request_verdicts(responses: DataFrame, dataset: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate every request (of one dataset, or of all).

    Returns ``(pages, requests)``: ``pages`` has one row per distinct page
    with its chain position and copy count; ``requests`` has one row per
    request with ``dataset``, ``good`` and ``reason`` (``status``, ``body``
    or ``chain``; null when good).  The page table is materialized once;
    the request table is a small aggregate over it.
    """
    pages = memoized(responses, ("pages", dataset), lambda: _page_verdicts(responses, dataset),
                     materialized=True)
    return pages, _request_verdicts(pages)


def _page_verdicts(responses: DataFrame, dataset: str | None) -> DataFrame:
    summaries = page_summaries(responses, dataset).persist()
    release = [summaries]
    # Only requests whose pages are all good and unambiguous can be
    # accepted, so only they need their chain ranked.
    candidates = (summaries.groupBy("request_id")
                  .agg(F.bool_and("ok").alias("all_ok"), F.max("variants").alias("v"))
                  .filter(F.col("all_ok") & (F.col("v") == 1)).select("request_id"))
    positions = chain_positions(summaries.join(candidates, "request_id", "left_semi"), release)
    pages = materialize(summaries.join(positions, PAGE_KEYS, "left"))
    for df in release:
        df.unpersist()
    return pages


def _request_verdicts(pages: DataFrame) -> DataFrame:
    requests = pages.groupBy("request_id").agg(
        F.first("dataset").alias("dataset"),
        F.count(F.lit(1)).alias("pages"),
        F.bool_and("status_ok").alias("all_status_ok"),
        F.bool_and("ok").alias("all_ok"),
        F.max("variants").alias("max_variants"),
        F.count("position").alias("reached"),
        F.count_distinct("position").alias("positions"),
        F.count_if(F.col("next_key").isNull()).alias("ends"),
    )
    chain_ok = ((F.col("reached") == F.col("pages")) & (F.col("positions") == F.col("pages"))
                & (F.col("ends") == 1) & (F.col("max_variants") == 1))
    good = F.col("all_ok") & chain_ok
    requests = requests.select(
        "request_id", "dataset", good.alias("good"),
        F.when(~F.col("all_status_ok"), "status")
         .when(~F.col("all_ok"), "body")
         .when(~chain_ok, "chain").alias("reason"))
    return requests


def good_pages(responses: DataFrame, dataset: str) -> DataFrame:
    """``request_id, url, page_index, copies`` of every page of a good request."""
    pages, requests = request_verdicts(responses, dataset)
    good = requests.filter("good").select("request_id")
    return (pages.join(good, "request_id", "left_semi")
            .select("request_id", "url", F.col("position").alias("page_index"), "copies"))


def explode_records(responses: DataFrame, dataset: str, element: T.DataType = T.StringType(),
                    reuse: bool = True) -> DataFrame:
    """Records of every good request of ``dataset``; see ``_explode``.

    They are written once for all that read them.  Without ``reuse`` nothing new is
    written: for callers that keep only some of the records.
    """
    key = ("records", dataset, element.simpleString())
    if not reuse and known(responses, key) is None:
        return _explode(responses, dataset, element)
    return memoized(responses, key, lambda: _explode(responses, dataset, element))


def _explode(responses: DataFrame, dataset: str, element: T.DataType) -> DataFrame:
    """One row per record of every good request of ``dataset``.

    Columns ``request_id, page_index, item_no, fetched_at, record`` where
    ``record`` is typed as ``element``.  Pages landed more than once are
    de-duplicated at record level, and only those: single copies never
    leave their partition for de-duplication.
    """
    positions = good_pages(responses, dataset)
    rows = (responses.filter((F.col("dataset") == dataset) & (F.col("status") == 200))
            .select("request_id", "url", "fetched_at", "body")
            .join(positions, PAGE_KEYS))
    parsed = parse_body(F.col("body"), dataset, element)
    records = rows.select(
        "request_id", F.col("page_index").cast("int").alias("page_index"), "fetched_at", "copies",
        F.posexplode(parsed[ARRAY_NAMES[dataset]]).alias("item_no", "record"))
    single = records.filter(F.col("copies") == 1)
    repeated = (records.filter(F.col("copies") > 1)
                .dropDuplicates(["request_id", "page_index", "item_no"]))
    return (single.unionByName(repeated)
            .select("request_id", "page_index", F.col("item_no").cast("int").alias("item_no"),
                    "fetched_at", "record"))


def scan_paged_json(responses: DataFrame, dataset: str) -> DataFrame:
    """Records of one dataset as JSON text, accepting only fully good requests."""
    return explode_records(responses, dataset).select(
        "request_id", "page_index", "item_no", "fetched_at", "record")


def page_chain_order(responses: DataFrame) -> DataFrame:
    """Position of every distinct landed page in its request's chain.

    A page that failed or holds no JSON object ends its chain; ``is_last`` marks
    a reachable good page that carries no pagination key.
    """
    generic = F.from_json(
        F.col("body"),
        T.StructType([T.StructField("pagination_key", T.StringType()),
                      T.StructField(CORRUPT, T.StringType())]),
        {"columnNameOfCorruptRecord": CORRUPT})
    good = F.coalesce((F.col("status") == 200) & F.col("body").rlike(r"^\s*\{") & generic.isNotNull()
                      & generic[CORRUPT].isNull(), F.lit(False))
    rows = responses.select(
        "request_id", "url", "page_no", "fetched_at",
        good.alias("good"),
        F.when(good, generic["pagination_key"]).alias("next_key"),
        query_param(F.col("url"), "pagination_key").alias("url_key"))
    nodes = rows.groupBy(*PAGE_KEYS).agg(
        F.first("page_no", ignorenulls=True).alias("page_no"),
        F.min("fetched_at").alias("fetched_at"),
        F.bool_and("good").alias("good"),
        F.min("next_key").alias("next_key"),
        F.first("url_key", ignorenulls=True).alias("url_key"))
    nodes = nodes.persist()
    release = [nodes]
    positions = chain_positions(nodes, release)
    out = materialize(nodes.join(positions, PAGE_KEYS, "left").select(
        "request_id", "url", "position", "page_no",
        (F.col("position").isNotNull() & F.col("good") & F.col("next_key").isNull()).alias("is_last")))
    for df in release:
        df.unpersist()
    return out
