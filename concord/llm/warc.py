"""Write web pages as WARC archives, read them back and order their index.

Archives are gzipped text files that Spark writes, so they land in any store
with its usual commit. Pages with the payload of an earlier page become revisit
records without payload. Reading gives a locally sorted run of index entries
for each archive; the runs are dealt out by ranges of URL key and time, and a
loser tree merges the runs of each range into one global capture history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.tables import staged
from concord.session import new_work_dir

# Payloads shorter than this are stored each time.
LEAST_SHARED_BYTES = 100
# Payload of an archive on average, and its most records.
ARCHIVE_BYTES = 128 << 20
RECORDS_PER_ARCHIVE = 5_000
# Index entries that are merged in one task, and those passed on at a time.
RANGE_ENTRIES = 250_000
BATCH_ENTRIES = 10_000

INDEX = ("url_key string, time string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, run string")


def with_first_capture(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages with payload size and digest, and the first page of equal payload.

    ``refers_to`` is null for that first page and for short payloads.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", "time", payload.alias("html")).withColumns({
        "payload_bytes": F.octet_length("html"),
        "payload_digest": F.sha2(F.encode("html", "UTF-8"), 256)})
    first = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("captures"))
             .where("captures > 1").drop("captures"))
    return pages.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))


def records_per_archive(pages: DataFrame) -> int:
    """How many pages of average size fill an archive."""
    average = pages.agg(F.avg(F.octet_length(F.col("html").cast("string")))).first()[0] or 0
    return max(1, min(RECORDS_PER_ARCHIVE, int(ARCHIVE_BYTES / max(average, 1))))


def write_archives(captures: DataFrame, path: str, most_records: int = RECORDS_PER_ARCHIVE) -> None:
    """Write the captures of :func:`with_first_capture` as WARC files in ``path``."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "html")).otherwise(http)
    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column, F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), page(F.col("page_id").cast("string")),
        F.when(F.col("refers_to").isNull(), "").otherwise(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                  "identical-payload-digest\r\nWARC-Refers-To: "),
            page(F.col("refers_to").cast("string")))),
        F.lit("\r\nWARC-Date: "), F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("payload_digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"), F.lit("\r\n\r\n"), F.col("block"))
    (captures.withColumn("block", block).select(record)
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", most_records).text(path))


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive, one at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record before byte {archive.tell()}")
        fields = {}
        while (line := archive.readline()) != b"\r\n":
            name, value = line[:-2].decode().split(": ", 1)
            fields[name] = value
        yield fields, archive.read(int(fields["Content-Length"]))
        archive.read(4)


def url_key(url: str) -> str:
    """Host parts from the top-level domain down, then path and query."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def index_entry(fields: dict[str, str], block: bytes) -> tuple:
    """Index entry of a record; a stored payload is checked against its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line[:16] == b"Content-Length: ")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (
            len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    return (url_key(fields["WARC-Target-URI"]), fields["WARC-Date"],
            _page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")))


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of the archives in ``path``, sorted within each archive."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    run = sorted((index_entry(*record) for record in records(archive)), key=_order)
                columns = [*zip(*run), [name.as_py()] * len(run)] if run else [[]] * 8
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    names = [field.split()[0] for field in INDEX.split(", ")]
    kinds = [pa.int64() if field.endswith("long") else pa.string() for field in INDEX.split(", ")]
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return archives.select("path", "content").mapInArrow(read, INDEX)


def merge_runs(runs: list[list[tuple]], key=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Inner nodes keep the run that lost there, so the next entry costs one
    comparison for each level above its run.
    """
    k, done = len(runs), (1,)
    if not k:
        return
    places = [0] * k

    def head(run: int) -> tuple:
        return (0, key(runs[run][places[run]]), run) if places[run] < len(runs[run]) else done

    heads = [head(run) for run in range(k)]
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    winner = winners[1] if k > 1 else 0
    while heads[winner] != done:
        yield runs[winner][places[winner]]
        places[winner] += 1
        heads[winner] = head(winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """All index entries in the order of URL key and capture time.

    Partitions follow each other in this order, and so do their rows.
    """
    names = runs.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[tuple]] = []
        last: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                run = last.get(entry[-1])
                if run is None or _order(run[-1]) > _order(entry):
                    run = last[entry[-1]] = []
                    parts.append(run)
                run.append(entry)
        merged = merge_runs(parts)
        while entries := list(islice(merged, BATCH_ENTRIES)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in
                 zip(zip(*entries), batch.schema)], names)

    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 runs.count() // RANGE_ENTRIES)
    return runs.repartitionByRange(ranges, "url_key", "time", "page_id").mapInArrow(
        merge, runs.schema)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as WARC archives in ``path`` and return their merged index.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``time``; other columns are
    ignored. A null html is an empty payload. Of pages with equal payloads of
    at least 100 bytes, the one with the least id is stored and the others
    refer to it; repeated rows of that id are all stored. An empty table gives
    an empty index.
    """
    write_archives(with_first_capture(pages), path, records_per_archive(pages))
    return merge_index(staged(read_runs(pages.sparkSession, path), "capture-runs"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages archived and read back, as a capture history by URL and time.

    Pages have no capture time; as ids are given in the order of capture, the
    id counts as seconds.
    """
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").withColumn(
        "time", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    return archive_pages(pages, new_work_dir(spark, "archives")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time")
