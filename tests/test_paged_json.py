"""Chain validation and record extraction, checked against a plain walk."""

from __future__ import annotations

import json
import random

from kessan.sources import paged_json as pj
from kessan.sources.datasets import scan_daily_quotes, scan_market_days
from tests.helpers import chain, responses


def brute_force(rows, array):
    """Records of good requests by walking each request's chain in Python."""
    by_request = {}
    for row in set(rows):
        by_request.setdefault(row[0], []).append(row)
    out = []
    for rid, pages in by_request.items():
        urls = {}
        for p in pages:
            urls.setdefault(p[4], []).append(p)
        if any(len(set(v)) > 1 for v in urls.values()):
            continue
        parsed = {}
        ok = True
        for url, (p,) in ((u, v[:1]) for u, v in urls.items()):
            try:
                body = json.loads(p[5]) if p[5] is not None else None
            except ValueError:
                body = None
            if p[3] != 200 or not isinstance(body, dict) or not isinstance(body.get(array), list):
                ok = False
            parsed[url] = (p, body)
        if not ok:
            continue
        key_of = {u: (u.split("pagination_key=")[1] if "pagination_key=" in u else None) for u in parsed}
        heads = [u for u, k in key_of.items() if k is None]
        if len(heads) != 1:
            continue
        order, url, seen = [], heads[0], set()
        while url is not None and url not in seen:
            seen.add(url)
            order.append(url)
            nxt = parsed[url][1].get("pagination_key")
            url = next((u for u, k in key_of.items() if nxt is not None and k == nxt), None)
            if nxt is not None and url is None:
                order = None
                break
        if order is None or len(order) != len(parsed):
            continue
        for index, u in enumerate(order, start=1):
            for item, rec in enumerate(parsed[u][1][array]):
                out.append((rid, index, item, json.loads(json.dumps(rec))))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def sample_rows():
    rec = lambda d, c: {"Date": d, "Code": c, "Close": 10}
    rows = []
    rows += chain("good", "daily_quotes", "daily_quotes",
                  [[rec("2025-01-06", "A")], [rec("2025-01-07", "A")], [rec("2025-01-08", "A")]])
    # Page numbers missing and landing order not chain order: links decide.
    rows += chain("shuffled", "daily_quotes", "daily_quotes",
                  [[rec("2025-02-03", "B")], [rec("2025-02-04", "B")], [rec("2025-02-05", "B")],
                   [rec("2025-02-06", "B")]], page_numbers=False, order=[0, 3, 1, 2])
    rows += chain("failed", "daily_quotes", "daily_quotes",
                  [[rec("2025-01-06", "C")], [rec("2025-01-07", "C")], [rec("2025-01-08", "C")]],
                  statuses={1: 500}, bodies={1: '{"message": "Internal error"}'})
    rows += chain("cut", "daily_quotes", "daily_quotes",
                  [[rec("2025-01-06", "D")], [rec("2025-01-07", "D")]], bodies={1: '{"daily_quotes": [{"Da'})
    rows += chain("missing", "daily_quotes", "daily_quotes",
                  [[rec("2025-01-06", "E")], [rec("2025-01-07", "E")], [rec("2025-01-08", "E")]])[:2]
    copy = chain("copied", "daily_quotes", "daily_quotes", [[rec("2025-03-03", "F")], []])
    rows += copy + [copy[0]]
    rows += chain("empty", "daily_quotes", "daily_quotes", [[]])
    return rows


def test_scan_matches_a_plain_walk(spark):
    rows = sample_rows()
    got = pj.scan_paged_json(responses(spark, rows), "daily_quotes").collect()
    got = sorted(((r.request_id, r.page_index, r.item_no, json.loads(r.record)) for r in got),
                 key=lambda r: (r[0], r[1], r[2]))
    assert got == brute_force(rows, "daily_quotes")
    assert {r[0] for r in got} == {"good", "shuffled", "copied"}
    shuffled = [r[3]["Date"] for r in got if r[0] == "shuffled"]
    assert shuffled == ["2025-02-03", "2025-02-04", "2025-02-05", "2025-02-06"]


def test_rejection_reasons(spark):
    _, requests = pj.request_verdicts(responses(spark, sample_rows()), "daily_quotes")
    reasons = {r.request_id: (r.good, r.reason) for r in requests.collect()}
    assert reasons["failed"] == (False, "status")
    assert reasons["cut"] == (False, "body")
    assert reasons["missing"] == (False, "chain")
    assert reasons["good"] == (True, None)
    assert reasons["copied"] == (True, None)


def test_cycle_is_unreachable(spark):
    rows = chain("loop", "market_days", "market_days", [[{"Date": "2025-01-01"}], [{"Date": "2025-01-02"}]])
    head, second = rows
    # Made-up pages whose keys point at each other and never at the head.
    a = ("loop", "market_days", None, 200, second[4].replace("kloop0", "x1"),
         json.dumps({"market_days": [], "pagination_key": "x2"}), second[6])
    b = ("loop", "market_days", None, 200, second[4].replace("kloop0", "x2"),
         json.dumps({"market_days": [], "pagination_key": "x1"}), second[6])
    order = pj.page_chain_order(responses(spark, [head, second, a, b])).collect()
    positions = {r.url.split("pagination_key=")[-1] if "pagination_key" in r.url else "head": r.position
                 for r in order}
    assert positions == {"head": 1, "kloop0": 2, "x1": None, "x2": None}
    assert pj.scan_paged_json(responses(spark, [head, second, a, b]), "market_days").count() == 0


def test_typed_quotes_and_calendar(spark):
    rec = {"Date": "2025-1-6", "Code": "13010", "Open": "3600", "Close": "-", "High": 3615.5,
           "AdjustmentFactor": 1}
    rows = chain("q", "daily_quotes", "daily_quotes", [[rec, {"Date": "2024-06-31", "Code": "X"}]])
    q = scan_daily_quotes(responses(spark, rows)).orderBy("item_no").collect()
    assert (q[0].Code, q[0].Open, q[0].Close, q[0].High, q[0].Volume, str(q[0].Date)) == (
        "13010", 3600.0, None, 3615.5, None, "2025-01-06")
    assert q[1].Date is None
    days = [{"Date": "2024-01-01", "HolidayDivision": "0", "IsTradingDay": False},
            {"Date": "2024-01-02", "HolidayDivision": 1, "IsTradingDay": True},
            {"Date": "2024-01-03", "HolidayDivision": 0, "IsTradingDay": "true"},
            {"Date": "some day"}]
    md = scan_market_days(responses(spark, chain("m", "market_days", "market_days", [days]))).orderBy("item_no").collect()
    assert [(r.HolidayDivision, r.IsTradingDay) for r in md] == [("0", False), ("1", True), ("0", None), (None, None)]


def test_long_chains_in_any_landing_order(spark):
    """Chains of 1 to 200 pages whose pages landed out of order keep every record."""
    draw = random.Random(4)
    rows, swapped = [], list(range(10)) + [11, 10]
    for name, size in (("one", 1), ("two", 2), ("swapped", 12), ("mixed", 57), ("long", 200)):
        order = swapped if name == "swapped" else draw.sample(range(size), size)
        pages = [[{"Date": "2025-01-06", "Code": f"{name}-{i}"}] for i in range(size)]
        rows += chain(name, "daily_quotes", "daily_quotes", pages, page_numbers=False, order=order)
    found = pj.explode_records(responses(spark, rows), "daily_quotes").collect()
    got = sorted((r.request_id, r.page_index, r.item_no, json.loads(r.record)) for r in found)
    first = min((g[1] for g in got), default=1), min((g[2] for g in got), default=0)
    expected = brute_force(rows, "daily_quotes")
    assert len(expected) == 272 and first[0] == 1
    assert [(a, b, d) for a, b, _, d in got] == [(a, b, d) for a, b, _, d in expected]
