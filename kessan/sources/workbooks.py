"""Workbooks: decode, map sheet rows to announcements, keep the linked ones."""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.functions.codes import sheet_code
from kessan.functions.text import clean_text
from kessan.schemas import SHEET_SCHEMA
from kessan.sources import xlsx
from kessan.sources.memo import memoized
from kessan.sources.xlsx import WorkbookError, read_first_sheet

# The decoder runs in Python workers; ship its code with the task so that
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_TYPE = pa.struct([("kind", pa.string()), ("value", pa.string())])
_ARROW_SCHEMA = pa.schema([("input_id", pa.string()), ("row_no", pa.int64()),
                           ("cells", pa.list_(_CELL_TYPE)), ("error", pa.string())])


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows, cells, errors = [], [], [], []
        for input_id, content in zip(batch.column("input_id").to_pylist(),
                                     batch.column("content").to_pylist()):
            try:
                decoded = list(read_first_sheet(content or b""))
            except WorkbookError as exc:
                ids.append(input_id)
                rows.append(None)
                cells.append(None)
                errors.append(str(exc) or "decode")
                continue
            ids.append(input_id)
            rows.append(None)
            cells.append(None)
            errors.append(None)
            for row_no, row in decoded:
                ids.append(input_id)
                rows.append(row_no)
                cells.append([None if c is None else {"kind": c[0], "value": c[1]} for c in row])
                errors.append(None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()), pa.array(rows, pa.int64()),
             pa.array(cells, pa.list_(_CELL_TYPE)), pa.array(errors, pa.string())],
            schema=_ARROW_SCHEMA)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """``input_id, row_no, cells, error`` for every workbook.

    A readable workbook gives one marker row (no row number, no error) and
    one row per non-blank sheet row; one that cannot be decoded gives a
    single row with ``error`` set.  Only the id and the bytes cross into
    Python.
    """
    return memoized(workbooks, "decoded", lambda: workbooks.select("input_id", "content")
                    .mapInArrow(_decode_batches, SHEET_SCHEMA))


def scan_workbooks(workbooks: DataFrame) -> DataFrame:
    """Rows of typed cells of every readable workbook's first worksheet."""
    return (decode_workbooks(workbooks).filter(F.col("row_no").isNotNull())
            .select("input_id", "row_no", "cells"))


def readable_workbooks(workbooks: DataFrame) -> DataFrame:
    """``input_id`` of every workbook that decodes, including empty ones."""
    return (decode_workbooks(workbooks).filter(F.col("row_no").isNull() & F.col("error").isNull())
            .select("input_id").distinct())


def workbook_failures(workbooks: DataFrame) -> DataFrame:
    """``input_id`` of every workbook that is not a readable .xlsx."""
    return (decode_workbooks(workbooks).filter(F.col("error").isNotNull())
            .select("input_id").distinct())


def _cell(i: int):
    return F.get(F.col("cells"), i)


def sheet_rows(sheet: DataFrame, header_row: int = 5) -> DataFrame:
    """Map data rows (below the header) to the announcement schema.

    Kept rows have a date-typed first cell and a present second cell; text
    that merely looks like a date does not count.
    """
    c0, c1, c2, c4, c7 = _cell(0), _cell(1), _cell(2), _cell(4), _cell(7)
    kept = sheet.filter((F.col("row_no") > header_row) & (c0["kind"] == "date") & c1.isNotNull())
    year_end = F.when(c4["kind"] == "date", c4["value"]).otherwise(F.coalesce(c4["value"], F.lit("")))
    fiscal_year = F.when(c4["kind"] == "date", F.substring(c4["value"], 1, 4)).otherwise(
        F.substring_index(year_end, "-", 1))
    return kept.select(
        "input_id", "row_no",
        sheet_code(c1["kind"], c1["value"]).alias("Code"),
        clean_text(c2["value"]).alias("CompanyName"),
        c0["value"].alias("Date"),
        c0["value"].alias("AnnouncementDate"),
        year_end.alias("FiscalYearEnd"),
        clean_text(c7["value"]).alias("FiscalQuarter"),
        fiscal_year.alias("FiscalYear"),
    )
