"""Token counts of documents, without keeping their tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.tables import documents, tokenizer_file, utf8
from concord.llm.word_tokens import WordTokens

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``tokenizer`` is the file of a tokenizer that drops white space. Texts are
    encoded in Arrow functions in batches of equal bytes, long texts cut at
    white space, and only lengths leave the batch. A null or empty text has 0
    bytes and 0 tokens; repeated rows and a null id keep their own row; other
    columns are ignored. Returns ``(id_col, n_bytes, n_tokens, over_limit)``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.load(tokenizer)
        for batch in batches:
            texts = utf8(batch.column(1))
            counts = np.zeros(len(texts), dtype=np.int64)
            for row, ids in tokens.encode(texts):
                counts[row] += len(ids) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(counts),
                 pa.array(counts > limit)],
                [id_col, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(id_col, F.col(text_col).cast("string"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to plan batches and find over-long texts."""
    return count_tokens(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
