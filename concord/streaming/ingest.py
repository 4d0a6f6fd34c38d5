"""Continuously load admission extracts into the store as their files arrive.

Each micro-batch is one run of the batch load (:func:`ingest_admissions`),
with the stream's own id and the batch id as its run id. The load is idempotent (participants are
upserted by id, reports appended only if absent), so when Spark replays a
batch after a failure, or a restart picks the stream up from its checkpoint,
no row is appended twice and none is lost; repeated or re-delivered rows in
later batches are absorbed by the same merge.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from concord import schemas
from concord.plans.ingest import ingest_admissions
from concord.sources.store import Store

RUN_PREFIX = "stream-"


def start_admissions_stream(spark: SparkSession, store: Store, source_dir: str,
                            checkpoint_dir: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start loading the Parquet files landing in ``source_dir`` into ``store``.

    ``checkpoint_dir`` records which files are done; it must be on storage
    every executor and the driver can reach. With ``available_now`` the
    stream processes what has arrived and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(schemas.APC)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = reader.parquet(source_dir)

    # Spark keeps a stream's id in its checkpoint, so a restarted stream has the same one.
    stream_id: Future[str] = Future()

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_admissions(batch.sparkSession, store, batch,
                          run_id=f"{RUN_PREFIX}{stream_id.result()}-{batch_id}")

    writer = (arriving.writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint_dir)
              .queryName(f"ingest_admissions_{abs(hash(store.root)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    stream_id.set_result(query.id)
    return query


def streamed_appends(spark: SparkSession, store: Store) -> DataFrame:
    """Every report row that streams into the store appended, each once."""
    return spark.read.schema(schemas.REPORTED_ETHNICITY).parquet(
        store.path(f"loads/{RUN_PREFIX}*/reported_ethnicity"))
