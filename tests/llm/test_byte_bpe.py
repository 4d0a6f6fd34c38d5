"""Byte-level BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from concord.llm.byte_bpe import ByteBpe, check_round_trip

# Made-up texts with odd white space, marks and special strings.
TEXTS = [None, "", " ", "a\n \nb  c   ", "I'll say it's <|endoftext|> \x1c\x85  done!\t\t",
         "Zażółć 你好 \U0001f600 é 123456 x_y", "ab" * 20000, " " * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(path):
    return ByteBpe(path, cached_words=50), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text(alphabet="ab the'llsn \n\t.1", max_size=60))
def test_ids_and_text_equal_the_library(both, text):
    own, library = both
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text).tolist() == ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_broken_characters_decode_like_the_library(both):
    own, library = both
    ids = library.encode("é你", add_special_tokens=False).ids[:-1]
    for part in (ids, ids[1:], [own.byte_ids[0xE4], own.byte_ids[0x41]]):
        assert own.decode(part) == library.decode(part, skip_special_tokens=False)


def test_digests_of_documents(spark, path, both):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens int")
    rows = {r["doc_id"]: r for r in check_round_trip(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = both[1].encode(text or "", add_special_tokens=False).ids
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert check_round_trip(docs.limit(0), path).count() == 0
