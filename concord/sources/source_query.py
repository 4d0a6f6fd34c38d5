"""Read a query over a source database into a partitioned frame with a declared schema.

Against a live database the query runs there, through JDBC, so its filters,
joins and ``DISTINCT`` execute next to the data; the read is split into
``num_partitions`` ranges of a numeric column so executors fetch in
parallel. Against source tables already landed as files, the same SQL text
runs on Spark over those tables. Either way the result is checked against the
declared schema: columns are selected and cast by name, and a missing column
fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a hospital source tells about each patient's stays, summed up there, so
# that one row for each patient leaves it.
ADMISSION_SPANS_SQL = """
SELECT participant_id, min(admidate) AS first_admission, max(admidate) AS last_admission,
       count(DISTINCT epikey) AS episodes, count(DISTINCT procode) AS providers
FROM apc
GROUP BY participant_id
"""
ADMISSION_SPANS_SCHEMA = T.StructType([
    T.StructField("participant_id", T.StringType()),
    T.StructField("first_admission", T.DateType()),
    T.StructField("last_admission", T.DateType()),
    T.StructField("episodes", T.LongType()),
    T.StructField("providers", T.LongType()),
])


class SchemaMismatchError(ValueError):
    """A source query did not return the declared columns."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"source query lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source_query(spark: SparkSession, query: str, schema: T.StructType, *,
                      tables: dict[str, DataFrame] | None = None, url: str | None = None,
                      properties: dict[str, str] | None = None,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None,
                      fetch_size: int = 10_000) -> DataFrame:
    """Run ``query`` against a source and return its rows under ``schema``.

    With ``url``, the query is sent over JDBC; give ``partition_column`` with
    bounds and ``num_partitions`` to read in parallel ranges (the column must
    be among the query's output columns). With ``tables``, each frame is
    registered under its name and the query runs on Spark.
    """
    if url:
        reader = (spark.read.format("jdbc").option("url", url)
                  .option("dbtable", f"({query}) source_query")
                  .option("fetchsize", str(fetch_size)))
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        if partition_column:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound))
                      .option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions)))
        return conform(reader.load(), schema)
    if tables is None:
        raise ValueError("give either a JDBC url or the landed source tables")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return conform(spark.sql(query), schema)
