"""Streaming loads give the batch result, whatever the batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F
from concord.plans import ingest as ing
from concord.sources import store as st
from concord.sources.tables import Tables
from concord.streaming.ingest import start_admissions_stream, streamed_appends


def _bootstrap(spark, sf_dir, root):
    return st.bootstrap_store(spark, sf_dir, root)


def test_stream_ingest_equals_batch_ingest_across_a_restart(spark, sf0001, tmp_path):
    apc = Tables(spark, sf0001).apc
    incoming = str(tmp_path / "incoming")
    # Later extracts first, and the rest after a restart: arrival order must not matter.
    late = apc.where(F.col("extract_date") >= "2018-01-01")
    early = apc.where(F.col("extract_date") < "2018-01-01")
    late.repartition(2).write.parquet(f"{incoming}/part1")
    streamed = _bootstrap(spark, sf0001, str(tmp_path / "streamed"))
    checkpoint = str(tmp_path / "checkpoint")
    start_admissions_stream(spark, streamed, f"{incoming}/*", checkpoint,
                            files_per_batch=1).awaitTermination()
    early.repartition(2).write.parquet(f"{incoming}/part2")
    start_admissions_stream(spark, streamed, f"{incoming}/*", checkpoint,
                            files_per_batch=1).awaitTermination()
    # A second stream over the same files finds nothing new and leaves the first one's logs.
    start_admissions_stream(spark, streamed, f"{incoming}/*",
                            str(tmp_path / "second")).awaitTermination()
    batch = _bootstrap(spark, sf0001, str(tmp_path / "batch"))
    expected = ing.ingest_admissions(spark, batch, apc).appended
    got = streamed_appends(spark, streamed)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert (streamed.read(spark, "participant").exceptAll(batch.read(spark, "participant"))
            .count() == 0)
