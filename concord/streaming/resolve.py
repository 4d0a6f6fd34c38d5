"""Keep a table of resolved ethnicities up to date as reports reach the store.

The stream reads appended report files, decodes them against the broadcast
vocabulary (a stream-static join), drops reports it has seen before (a
streaming deduplication whose state is keyed by the whole report, so it is
spread evenly over the state partitions), and keeps each
``(participant, code, source)`` group's count and latest date as streaming
aggregation state. Each micro-batch emits the groups it changed.

A group's sort key under the rule only improves as reports arrive, so a
participant's answer is the best key any of its groups has reached. The
maintained table therefore keeps each participant's best key, and a batch is
merged by taking, per participant, the better of the stored and the new key.
That merge is idempotent, which makes a replayed batch harmless.

The table is partitioned into hash buckets of the participant id. A batch
reads and rewrites only the buckets its participants fall in (dynamic
partition overwrite), so a small batch does not rewrite the whole table.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concord import schemas
from concord.functions.bins import hash_bucket
from concord.operators import resolve as rs
from concord.policy import DEFAULT_POLICY, ResolutionPolicy
from concord.session import dimension
from concord.sources.store import path_exists, remove_own_path

KEY = "best_key"
BUCKET = "bucket"
DEFAULT_BUCKETS = 32
WRITERS_PER_BUCKET = 32


def _key(policy: ResolutionPolicy):
    return F.struct(
        F.col("tier"), (-F.col("eth_count")).alias("neg_count"),
        (-F.datediff(F.col("max_source_date"), F.lit("1970-01-01").cast("date"))).alias("neg_day"),
        F.coalesce(F.col("source_rank"), F.lit(1 << 20)).alias("source_rank"),
        F.coalesce(F.col("population_rank"), F.lit(1 << 20)).alias("population_rank"),
        F.col("ethnicity_code"),
    )


def maintained_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/resolved"


def read_maintained(spark: SparkSession, output_dir: str,
                    policy: ResolutionPolicy = DEFAULT_POLICY) -> DataFrame:
    """The maintained table as ``(participant_id, best_ethnicity_code)``.

    It is empty until a batch holds a report that counts.
    """
    if not path_exists(spark, maintained_path(output_dir)):
        return spark.createDataFrame([], schemas.RESOLVED)
    table = spark.read.parquet(maintained_path(output_dir)).drop(BUCKET)
    answer = (F.when(F.col(f"{KEY}.tier") == 0, F.col(f"{KEY}.ethnicity_code"))
              .when(F.col(f"{KEY}.tier") == 1, F.lit(policy.other_code))
              .otherwise(F.lit(policy.fallback_code)))
    return table.select("participant_id", answer.alias("best_ethnicity_code"))


def start_resolution_stream(spark: SparkSession, reports_dir: str, concept: DataFrame,
                            output_dir: str, checkpoint_dir: str,
                            policy: ResolutionPolicy = DEFAULT_POLICY,
                            files_per_batch: int | None = None,
                            available_now: bool = True,
                            buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start maintaining ``<output_dir>/resolved`` from report files in ``reports_dir``.

    ``buckets`` fixes the table's hash partitioning; keep it for the life of
    the table.
    """
    if policy.pooled:
        raise ValueError("the maintained resolution supports per-source counting only")
    reader = spark.readStream.schema(schemas.REPORTED_ETHNICITY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = reader.parquet(reports_dir)
    vocab = dimension(concept.select("uid", "concept_code"))
    eth = vocab.select(F.col("uid").alias("_eth_uid"), F.col("concept_code").alias("ethnicity_code"))
    src = vocab.select(F.col("uid").alias("_src_uid"), F.col("concept_code").alias("source"))
    groups = (arriving
              .where(F.col("source_date").isNotNull())
              .join(eth, F.col("ethnicity_cid") == F.col("_eth_uid"), "inner")
              .join(src, F.col("source_cid") == F.col("_src_uid"), "left")
              .select(*rs.REPORT_KEY)
              .dropDuplicates(rs.REPORT_KEY)
              .groupBy("participant_id", "ethnicity_code", "source")
              .agg(F.count(F.lit(1)).alias("eth_count"),
                   F.max("source_date").alias("max_source_date")))
    table = maintained_path(output_dir)
    # Several tasks write a bucket; adaptive execution joins those with little to write.
    part = F.pmod(F.hash("participant_id"), F.lit(WRITERS_PER_BUCKET))
    stream_id: Future[str] = Future()

    def merge(changed: DataFrame, batch_id: int) -> None:
        if changed.isEmpty():
            return
        session = changed.sparkSession
        best = (rs.ranked_groups(changed, policy)
                .groupBy("participant_id").agg(F.min(_key(policy)).alias(KEY))
                .withColumn(BUCKET, hash_bucket("participant_id", buckets))
                .persist(StorageLevel.MEMORY_AND_DISK))
        schema = best.schema
        if not path_exists(session, table):
            best.repartition(BUCKET, part).write.partitionBy(BUCKET).parquet(table)
            best.unpersist()
            return
        # At most ``buckets`` small integers: the partitions this batch touches.
        touched = [r[BUCKET] for r in best.select(BUCKET).distinct().collect()]
        current = session.read.schema(schema).parquet(table).where(F.col(BUCKET).isin(touched))
        merged_rows = (current.unionByName(best)
                       .groupBy("participant_id", BUCKET).agg(F.min(KEY).alias(KEY))
                       .select(*schema.names))
        # The table cannot be overwritten while it is read: stage the merged buckets first. A
        # batch repeated after a stop takes them from there, as the table may have lost some.
        staging = f"{output_dir.rstrip('/')}/staging/{stream_id.result()}-{batch_id}"
        if not path_exists(session, f"{staging}/_SUCCESS"):
            (merged_rows.repartition(BUCKET, part).write.mode("overwrite").partitionBy(BUCKET)
             .parquet(staging))
        best.unpersist()
        (session.read.schema(schema).parquet(staging).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table))
        remove_own_path(session, staging)

    writer = (groups.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    stream_id.set_result(query.id)
    return query
