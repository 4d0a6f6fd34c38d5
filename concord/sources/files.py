"""Readers for the delimited files that feed the store and the profile.

Every reader declares its schema, so no pass over the file is spent inferring
one, and codes such as ``'99'`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import schemas
from concord.operators.ancestry import ANCESTRIES, ancestry_column, select_ancestry


def read_vocabulary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headed vocabulary file: ``concept_code, codesystem, description``.

    An empty description is read as null.
    """
    return spark.read.csv(path, header=True, schema=schemas.VOCABULARY_FILE)


def read_categories_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headed category file; the text ``NA`` is a missing value."""
    return spark.read.csv(path, header=True, schema=schemas.ETHNICITY_CATEGORY, nullValue="NA")


def read_ancestry_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The wide, tab-separated per-sample ancestry file, reduced to the five proportions.

    Columns are found by header name, not position, and the proportions are
    cast to double; other columns are dropped before anything else reads them.
    """
    raw = spark.read.csv(path, header=True, sep="\t", inferSchema=False)
    typed = raw.select("participant_id",
                       *[F.col(ancestry_column(a)).cast("double").alias(ancestry_column(a))
                         for a in ANCESTRIES])
    return select_ancestry(typed)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Export a frame to a database table over JDBC, in batched inserts per partition."""
    writer = (df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
