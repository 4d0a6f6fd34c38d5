"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, as a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.ngram_join import link_documents
from concord.llm.packing import pack_documents
from concord.llm.quality import score_quality
from concord.llm.surrogates import KEY, replace_personal_data
from concord.llm.tables import documents, staged, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts; all of them if none has a label to learn from."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    if labels.where("quality is not null").join(docs, "doc_id", "left_semi").isEmpty():
        return docs
    rejected = score_quality(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies.

    Of repeated rows, with equal id and text, one stays. Rows without an id all stay.
    """
    copies = link_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi")
                         .dropDuplicates(["doc_id", "text"])).select(docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates, lengths brought up to date."""
    return (replace_personal_data(docs, KEY).drop("n_replaced")
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
