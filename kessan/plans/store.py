"""Versioned output folders.

Every run writes a new version folder below a table's root and marks it
committed when all of its files are written.  Readers take the newest
committed version, so a run is applied atomically, a failed run leaves the
previous version in place, and nothing written earlier is ever removed or
rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def new_batch(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """A fresh version folder for a stream's micro-batch, or None if an earlier
    attempt at the batch was committed.

    Every attempt has its own folder, so a batch that was interrupted between
    its writes is simply written again; readers never see the first attempt.
    """
    name = f"v-{batch_id:012d}-"
    if any(v.rsplit("/", 1)[1].startswith(name) for v in versions(spark, root)):
        return None
    return f"{root.rstrip('/')}/{name}{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version_path: str) -> None:
    fs, path = _fs(spark, f"{version_path}/{MARKER}")
    fs.create(path, True).close()


def versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                out.append(status.getPath().toString())
    return sorted(out)


def current(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder."""
    fs, _ = _fs(spark, root)
    for name in sorted(folder_names(spark, root), reverse=True):
        if name.startswith("v-") and fs.exists(_fs(spark, f"{root.rstrip('/')}/{name}/{MARKER}")[1]):
            return f"{root.rstrip('/')}/{name}"
    return None


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``."""
    fs, folder = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, in place of a file that is there."""
    gateway, jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    kind = getattr(hadoop, "Options$Rename")
    how = gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    fs, to = _fs(spark, target)
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(hadoop.Path(source), to, how)
    if fs.getScheme() == "file" and hasattr(fs, "getChecksumFile"):  # moved along, but of no use to readers of the folder
        fs.getRaw().delete(fs.getChecksumFile(to), False)


def publish_files(spark: SparkSession, drafts: str, names: dict[str, str], root: str) -> None:
    """Move the one text file of each folder below ``drafts`` to its name below ``root``.

    ``names`` maps folders to names.  A name that is free takes a plain move, which costs
    a small part of a replacement.  The texts never pass through here.
    """
    fs, _ = _fs(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.getScheme() == "file" and hasattr(fs, "getRaw"):
        fs = fs.getRaw()  # checksums stay with the drafts: they are of no use to readers of the folder

    def publish(folder: str) -> None:
        found = [s.getPath() for s in fs.listStatus(path(f"{drafts}/{folder}"))]
        [part] = [f for f in found if f.getName().endswith(".txt")]
        to = path(f"{root}/{names[folder]}")
        if fs.exists(to) or not fs.rename(part, to):
            replace_file(spark, part.toString(), f"{root}/{names[folder]}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(publish, names))


def describe_files(spark: SparkSession, files: list[str]) -> str:
    """Address, length and time of change of each file, one a line."""
    lines = []
    for file in sorted(files):
        fs, path = _fs(spark, file)
        status = fs.getFileStatus(path)
        lines.append(f"{file} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(lines)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file through the cluster's own file systems."""
    fs, target = _fs(spark, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, source = _fs(spark, path)
    stream = fs.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version of a Parquet table, or an empty frame."""
    path = current(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data")


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new committed version and return its folder."""
    path = new_version(root)
    df.write.parquet(f"{path}/data")
    commit(df.sparkSession, path)
    return path


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder this run created."""
    fs, path = _fs(spark, folder)
    fs.delete(path, True)
