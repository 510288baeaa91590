"""Reuse of scan results within one run.

A job often reads the same landed dataset several times (announcements
feed both the merge and the reject table; the calendar feeds both the
closure days and the market days).  Without reuse, each reference would
re-parse every page body and re-validate every chain.

A reused result is written once as Parquet below the shared checkpoint
folder and read back.  That cuts its lineage, so plans built on top of it
stay flat instead of embedding every upstream plan again; later reads get
column pruning and filter pushdown; and a lost executor re-reads the files
rather than recomputing the scan.  The files are removed when the Python
process that wrote them exits.  Results are kept per input object (a
DataFrame or a whole landing), so separate runs never share data.
"""

from __future__ import annotations

import atexit
import uuid
import weakref
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame

from kessan.session import ensure_checkpoint_dir

_CACHE: "weakref.WeakKeyDictionary[Hashable, dict]" = weakref.WeakKeyDictionary()
_WRITTEN: list[tuple[object, str]] = []


def _remove_written() -> None:
    from kessan.plans import store
    for spark, path in _WRITTEN:
        try:
            store.remove_own(spark, path)
        except Exception:
            pass


atexit.register(_remove_written)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (see the module notes)."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/kessan-stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _WRITTEN.append((spark, path))
    return spark.read.parquet(path)


def _slot(owner: Hashable) -> dict:
    slot = _CACHE.get(owner)
    if slot is None:
        slot = {}
        _CACHE[owner] = slot
    return slot


def known(owner: Hashable, key: Hashable) -> DataFrame | None:
    """The result kept for ``(owner, key)``, if there is one."""
    return _CACHE.get(owner, {}).get(key)


def memoized(owner: Hashable, key: Hashable, build: Callable[[], DataFrame],
             materialized: bool = False) -> DataFrame:
    """``build()`` materialized once per ``(owner, key)``; with
    ``materialized`` the builder has done that itself."""
    slot = _slot(owner)
    if key not in slot:
        result = build()
        slot[key] = result if materialized else materialize(result)
    return slot[key]
