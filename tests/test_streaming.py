"""Streaming ingest: arrival in groups, restarts, and the batch result."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import DataFrameWriter

from kessan.sources.paged_json import scan_paged_json
from kessan.streaming.quote_upsert import run_quote_upsert
from tests.helpers import T0, chain, responses


def landed_rows():
    rec = lambda d: {"Date": d, "Code": "13010", "Close": 1}
    good = chain("good", "daily_quotes", "daily_quotes", [[rec("2025-01-06")], [rec("2025-01-07")], [rec("2025-01-08")]])
    bad = chain("bad", "daily_quotes", "daily_quotes", [[rec("2025-01-06")], [rec("2025-01-07")]],
                statuses={1: 503}, bodies={1: None})
    other = chain("days", "market_days", "market_days", [[{"Date": "2025-01-01", "HolidayDivision": "0"}]])
    return good, bad, other


def fail_once(monkeypatch, after):
    """Have the stream stop after so many further Parquet writes."""
    write, left = DataFrameWriter.parquet, [after]

    def parquet(self, path, *args, **kwargs):
        if "/kessan-stage/" not in path:
            left[0] -= 1
            if left[0] < 0:
                raise OSError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


def test_bars_of_a_retracted_request_give_way_to_earlier_ones(spark, scratch):
    bar = lambda day, close: {"Date": day, "Code": "13010", "Close": close}
    first = chain("first", "daily_quotes", "daily_quotes", [[bar("2025-01-06", 1)]])
    later = chain("later", "daily_quotes", "daily_quotes", [[bar("2025-01-06", 2), bar("2025-01-07", 2)]],
                  start=T0 + dt.timedelta(days=1))
    changed = [(*later[0][:5], '{"daily_quotes": []}', later[0][6])]
    closes = []
    for n, rows in enumerate((first, later, changed)):
        responses(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part{n}")
        table = run_quote_upsert(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt")
        closes.append(sorted((str(r.Date), r.Close) for r in table.collect()))
    assert closes == [[("2025-01-06", 1.0)], [("2025-01-06", 2.0), ("2025-01-07", 2.0)], [("2025-01-06", 1.0)]]
