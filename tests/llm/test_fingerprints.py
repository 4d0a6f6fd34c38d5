"""Fingerprints against plain set arithmetic on small texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from concord.llm.fingerprints import (
    compare_with_edits, differing, digests, fingerprint, likeness, sketch, stored_likeness, table,
    with_next_text,
)

WORDS = [f"word{i}" for i in range(300)]
# Made-up texts, with a null, repeated texts and gaps between the ids.
TEXTS = {0: " ".join(WORDS), 1: None, 2: "", 5: "é\n\nb c", 700: "one two three four five six",
         701: "one two three four five six", 5000: " ".join(WORDS[:200])}


def test_edits_and_order_of_documents(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()],
                                 "doc_id long, text string, own string")
    rows = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    order = sorted(TEXTS, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = TEXTS[i] or "", TEXTS[after] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and 0 <= rows[i]["near_edited"] <= 1
    assert rows[700]["fingerprint"] == rows[701]["fingerprint"] != rows[0]["fingerprint"]
    assert rows[701]["near_next"] == rows[2]["near_next"] == 1.0
    assert rows[0]["near_edited"] > 0.4
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_all_differing_digests_are_found(spark):
    spans = [(0, 60), (0, 60), (5, 60), (30, 90), (60, 400), (0, 1), (0, 0)]
    pairs = [(i, j, [*range(*a)], [*range(*b)])
             for i, a in enumerate(spans) for j, b in enumerate(spans)]
    keys = lambda column: digests(F.concat_ws(" ", column), F.lit(1))
    cells = F.lit(400).cast("long")
    rows = (spark.createDataFrame(pairs, "i int, j int, a array<int>, b array<int>")
            .withColumns({"a": keys("a"), "b": keys("b")})
            .select(F.size("a"), F.size("b"), F.size(F.array_intersect("a", "b")),
                    differing(table(F.col("a"), cells), table(F.col("b"), cells), cells))).collect()
    for a, b, shared, found in rows:
        assert found == a + b - 2 * shared


def test_a_full_table_fails_instead_of_guessing(spark):
    keys = digests(F.concat_ws(" ", F.sequence(F.lit(1), F.lit(200))), F.lit(1))
    cells = F.lit(8).cast("long")
    none = digests(F.lit(""), F.lit(1))
    assert spark.range(1).select(
        differing(table(keys, cells), table(none, cells), cells)).first()[0] is None


def test_scattered_edits_of_long_texts_leave_them_alike(spark):
    # Made-up texts: 600 paragraphs of 40 words, and one paragraph of 600 sentences.
    parts = [" ".join(f"w{i * j % 997}" for j in range(1, 41)) + "." for i in range(1, 601)]
    edited = [f"{part[:-1]} new." if i % 100 == 50 else part for i, part in enumerate(parts)]
    for rows in ([(2, "\n".join(parts)), (1, "\n".join(edited))],
                 [(2, " ".join(parts)), (1, "Now, " + " ".join(parts))]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert all(r["near_next"] > 0.95 for r in compare_with_edits(docs).collect())


def test_order_of_ids_far_apart(spark):
    ids = [(i * i * i * 1009 - 10**6,) for i in range(400)]
    docs = spark.createDataFrame(ids, "doc_id long").repartition(7).withColumn(
        "text", F.col("doc_id").cast("string"))
    order = sorted((i for i, in ids), reverse=True)
    after = {r["doc_id"]: int(r["next_text"]) for r in with_next_text(docs).collect()}
    assert after == dict(zip(order, [*order[1:], order[0]]))


def test_stored_fingerprints_compare_without_their_texts(spark):
    lines = [f"line {i} of a made-up text" for i in range(60)]
    texts = ["", "one", "\n".join(lines), "\n".join(lines[:57]), "\n".join([*lines[3:], "new"]),
             "\n".join(lines[:8]), "\n".join(lines[5:15])]
    a = spark.createDataFrame([(t,) for t in texts], "a string").select(
        "a", sketch(F.col("a")).alias("x"))
    pairs = a.crossJoin(a.toDF("b", "y")).select(
        "a", "b", likeness(F.col("x"), F.col("y")).alias("full"), "x", "y")
    rows = pairs.select("a", "b", "full", fingerprint(F.col("x")).alias("x"),
                        fingerprint(F.col("y")).alias("y")).select(
        "a", "b", "full", stored_likeness(F.col("x"), F.col("y")).alias("stored")).collect()
    for r in rows:
        own, other = ({p for p in r[side].split("\n") if p} for side in "ab")
        union = len(own | other)
        assert r["full"] == (len(own & other) / union if union else 1.0)
        # The least table has 48 cells, which peel up to some 40 digests.
        assert r["stored"] == (r["full"] if len(own ^ other) <= 40 else None)
