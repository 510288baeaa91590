"""Builders for small landed tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

RESPONSES = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("url", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType())])

BASE_URL = "https://api.example.test/v1/data"
T0 = dt.datetime(2025, 1, 6, 8, 0, tzinfo=dt.timezone.utc)


def chain(request_id, dataset, array, pages, page_numbers=True, start=T0, order=None,
          statuses=None, bodies=None):
    """Landed rows of one paged request whose pages hold ``pages`` (lists of
    records).  ``order`` permutes landing times; ``statuses`` and
    ``bodies`` override single pages."""
    rows = []
    keys = [f"k{request_id}{i}" for i in range(len(pages))]
    for i, records in enumerate(pages):
        body = {array: records}
        if i < len(pages) - 1:
            body["pagination_key"] = keys[i]
        url = f"{BASE_URL}?code=X" + ("" if i == 0 else f"&pagination_key={keys[i - 1]}")
        rank = order[i] if order else i
        status = (statuses or {}).get(i, 200)
        text = (bodies or {}).get(i, json.dumps(body, ensure_ascii=False))
        rows.append((request_id, dataset, (i + 1) if page_numbers else None, status, url, text,
                     start + dt.timedelta(milliseconds=300 * rank)))
    return rows


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)
