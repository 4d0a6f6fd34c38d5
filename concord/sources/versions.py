"""Published tables: whole versions in one folder, and a small file naming the current one.

A version is written to a folder of its own. The pointer file that names it is
written last, so readers see either the earlier version or the new one, never
part of either. A run that fails leaves the earlier version current. No file is
ever changed, which also holds on object stores without an atomic rename.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from concord.sources.store import fs_path

POINTERS = "_versions"


class NothingPublishedError(RuntimeError):
    """A table was read before its first version was published."""


def _pointers(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Pointer files by number, latest first."""
    path, fs = fs_path(spark, f"{folder}/{POINTERS}")
    if not fs.exists(path):
        return []
    files = [f.getPath() for f in fs.listStatus(path)]
    return sorted(((int(p.getName()), str(p)) for p in files if p.getName().isdigit()),
                  reverse=True)


def current_version(spark: SparkSession, folder: str) -> str:
    """The name of the current version.

    A pointer that is still being written does not count yet.
    """
    for _, pointer in _pointers(spark, folder):
        path, fs = fs_path(spark, pointer)
        stream = fs.open(path)
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        try:
            return json.loads(text)["version"]
        except ValueError:
            continue
    raise NothingPublishedError(f"nothing is published at {folder}")


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the current version."""
    return spark.read.parquet(f"{folder}/{current_version(spark, folder)}")


def publish_version(rows: DataFrame, folder: str, name: str | None = None) -> str:
    """Write ``rows`` as a new version and make it current; returns its name.

    Of two runs that publish at once, the second to write its pointer fails and
    leaves the first one's version current.
    """
    spark, folder = rows.sparkSession, folder.rstrip("/")
    version = name or f"version-{uuid.uuid4().hex}"
    number = max((n for n, _ in _pointers(spark, folder)), default=0) + 1
    rows.write.mode("errorifexists").parquet(f"{folder}/{version}")
    path, fs = fs_path(spark, f"{folder}/{POINTERS}/{number:012d}")
    out = fs.create(path, False)
    out.write(bytearray(json.dumps({"version": version}).encode()))
    out.close()
    return version
