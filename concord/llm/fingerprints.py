"""Document fingerprints that tell how much of a text changed.

Each paragraph of a text has a digest, or several if it is long. Each digest is
added to three cells of an invertible Bloom lookup table, which has more cells
the more digests there are. Subtracting the tables of two texts cancels what
they share. A cell that is left with a single digest gives it away; removing it
from its other cells uncovers more, until the table is empty and all differing
digests are known. If digests remain, the two tables are built again with more
cells.

Everything is a column expression, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.llm.tables import documents, staged
from concord.session import dimension

# Least cells for each of the three hash functions in a stored fingerprint.
CELLS = 16
PEELING_ROUNDS = 12
CHECK_BITS = 24
# Words of the longest paragraph that has a single digest, and of the longest piece.
PIECE_WORDS = 64
# A word, or 24 characters of a longer one, and the space after it.
WORD = r"(?:\S{1,24}+[^\S\n]*+)"
# Consecutive ids whose documents are put in order together.
IDS_TOGETHER = 256


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def digests(text: Column, words: Column) -> Column:
    """Distinct digests of the paragraphs; the low bits check the others.

    A paragraph of more than ``words`` words is cut at ends of sentences, so an
    insertion changes only the pieces around it. Where no sentence ends before a
    space, a piece has ``words`` words.
    """
    least = F.greatest(F.lit(1), F.floor(words / 4)).cast("string")
    pattern = F.concat(
        F.lit(WORD + "{1,"), words, F.lit(r"}+(?!\S)|" + WORD + "{"), least, F.lit(","), words,
        F.lit(r"}?(?<=[.!?]\s)|" + WORD + "{1,"), words, F.lit("}+"))

    def checked(digest: Column) -> Column:
        high = F.shiftright(digest, CHECK_BITS)
        return F.shiftleft(high, CHECK_BITS).bitwiseOR(
            F.pmod(F.xxhash64(high), F.lit(1 << CHECK_BITS)))

    pieces = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.array_distinct(F.transform(
        F.transform(pieces, lambda piece: F.xxhash64(piece)), checked))


def is_digest(value: Column) -> Column:
    check = F.lit(1 << CHECK_BITS)
    return F.pmod(F.xxhash64(F.shiftright(value, CHECK_BITS)), check) == F.pmod(value, check)


def placed(items: Column, cells: Column, sign: int = 1) -> Column:
    """The cells of digests ``(n, key)``, one in each third of a table."""
    return F.flatten(F.transform(items, lambda item: F.array(*(
        F.struct((F.pmod(F.xxhash64(item["key"], F.lit(part)), cells) + part * cells).alias("cell"),
                 (sign * item["n"]).alias("n"), item["key"].alias("key"))
        for part in range(3)))))


def summed(cells: Column) -> Column:
    """One entry for each cell: its number of digests and their exclusive-or.

    Cells that hold nothing are left out. Sorting brings entries of one cell
    together, so the work hardly grows faster than their number.
    """
    def total(entries: Column) -> Column:
        return F.aggregate(entries, F.struct(
            F.lit(0).cast("long").alias("cell"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("key")),
            lambda a, b: F.struct(b["cell"].alias("cell"), (a["n"] + b["n"]).alias("n"),
                                  a["key"].bitwiseXOR(b["key"]).alias("key")))

    def added(entries: Column) -> Column:
        first = F.filter(F.transform(entries, lambda entry, at: F.when(
            (at == 0) | (F.get(entries, at - 1)["cell"] != entry["cell"]), at)), F.isnotnull)
        return let(first, lambda starts: F.transform(starts, lambda start, at: total(F.slice(
            entries, start + 1, F.coalesce(F.get(starts, at + 1), F.size(entries)) - start))))

    return F.filter(let(F.sort_array(cells), added), lambda cell: (cell["n"] != 0) | (cell["key"] != 0))


def table(keys: Column, cells: Column) -> Column:
    """Number and exclusive-or of the digests in each cell that has any."""
    return summed(placed(F.transform(
        keys, lambda key: F.struct(F.lit(1).alias("n"), key.alias("key"))), cells))


def differing(a: Column, b: Column, cells: Column) -> Column:
    """How many digests two tables don't share, or null if peeling gets stuck."""
    less = F.transform(b, lambda c: F.struct(
        c["cell"].alias("cell"), (-c["n"]).alias("n"), c["key"].alias("key")))
    start = F.struct(summed(F.concat(a, less)).alias("left"), F.lit(0).alias("found"))

    def peel(state: Column, _: Column) -> Column:
        alone = F.filter(state["left"], lambda c: (F.abs(c["n"]) == 1) & is_digest(c["key"]))
        single = F.array_distinct(F.transform(
            alone, lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"))))
        return let(single, lambda own: F.when(F.size(own) == 0, state).otherwise(F.struct(
            summed(F.concat(state["left"], placed(own, cells, -1))).alias("left"),
            (state["found"] + F.size(own)).alias("found"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, peel,
                       lambda end: F.when(F.size(end["left"]) == 0, end["found"]))


def sketch(text: Column) -> Column:
    """Digests of a text and their table, whose cells are a power of two."""
    def of(keys: Column) -> Column:
        cells = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.lit(CELLS), F.size(keys)))))
        return let(cells.cast("long"), lambda n: F.struct(
            keys.alias("keys"), n.alias("cells"), table(keys, n).alias("table")))

    return let(digests(text, F.lit(PIECE_WORDS)), of)


def fingerprint(sketched: Column) -> Column:
    """A text form of a sketch's table: its size, then each cell that holds digests."""
    return F.concat_ws("-", sketched["cells"].cast("string"), F.transform(
        sketched["table"], lambda cell: F.concat_ws(
            ".", cell["cell"].cast("string"), cell["n"].cast("string"), F.lower(F.hex(cell["key"])))))


def likeness(a: Column, b: Column) -> Column:
    """Shared digests as a part of all digests of two sketches, from 0 to 1.

    The smaller table is first built again in the size of the larger one. Each
    retry has more cells than digests. Should three fail, which takes digests
    that agree in nearly all bits, the lists of digests are compared.
    """
    x, y = a["keys"], b["keys"]
    total = F.size(x) + F.size(y)

    def sized(own: Column, cells: Column) -> Column:
        return F.when(own["cells"] == cells, own["table"]).otherwise(table(own["keys"], cells))

    def retry(cells: Column) -> Column:
        return let(cells.cast("long"), lambda n: differing(table(x, n), table(y, n), n))

    unlike = F.coalesce(
        let(F.greatest(a["cells"], b["cells"]), lambda n: differing(sized(a, n), sized(b, n), n)),
        retry(F.greatest(F.lit(CELLS), F.floor(total * 0.7))),
        retry(2 * total + 1), retry(4 * total + 3),
        total - 2 * F.size(F.array_intersect(x, y)))
    return let(unlike, lambda n: F.when(total == 0, 1.0).otherwise((total - n) / (total + n)))


def stored_table(stored: Column) -> Column:
    """Size and cells of a table from its :func:`fingerprint`."""
    parts = F.split(stored, "-")

    def cell(part: Column) -> Column:
        return let(F.split(part, r"\."), lambda of: F.struct(
            of[0].cast("long").alias("cell"), of[1].cast("int").alias("n"),
            F.conv(of[2], 16, -10).cast("long").alias("key")))

    return F.struct(parts[0].cast("long").alias("cells"),
                    F.transform(F.slice(parts, F.lit(2), F.size(parts)), cell).alias("table"))


def folded(stored: Column, cells: Column) -> Column:
    """The table as it would be with fewer cells; both sizes are powers of two."""
    return summed(F.transform(stored["table"], lambda c: F.struct(
        (F.pmod(c["cell"], cells) + F.floor(c["cell"] / stored["cells"]) * cells).alias("cell"),
        c["n"].alias("n"), c["key"].alias("key"))))


def stored_likeness(a: Column, b: Column) -> Column:
    """Likeness of two texts from their stored fingerprints alone, from 0 to 1.

    The larger table is folded to the size of the smaller one. Null if either is
    null, or if the texts differ by more digests than these cells can tell.
    """
    def digests_in(stored: Column) -> Column:
        return F.aggregate(stored["table"], F.lit(0), lambda n, c: n + c["n"]) / 3

    def compare(x: Column, y: Column) -> Column:
        unlike = let(F.least(x["cells"], y["cells"]),
                     lambda n: differing(folded(x, n), folded(y, n), n))
        total = digests_in(x) + digests_in(y)
        return F.when(total == 0, 1.0).otherwise((total - unlike) / (total + unlike))

    return let(stored_table(a), lambda x: let(stored_table(b), lambda y: compare(x, y)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, next_text)``: the text of the next lower id, or for the
    least id that of the highest.

    Documents are ordered in ranges of ids, which hold a bounded number each.
    The highest ids of the ranges are dealt out in order, so that each task puts
    its own share of them in order, and one row for each share joins these.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.floor(F.col("doc_id") / IDS_TOGETHER).alias("range"))
    heads = staged(docs.groupBy("range").agg(F.max("doc_id").alias("head"))
                   .repartitionByRange("range").withColumn("share", F.spark_partition_id()), "heads")
    shares = Window.orderBy(F.desc("share"))
    lower = heads.groupBy("share").agg(F.max_by("head", "range").alias("top")).select(
        "share", F.coalesce(F.lead("top").over(shares), F.first("top").over(shares)).alias("lower"))
    after = heads.join(F.broadcast(lower), "share").select("range", F.coalesce(
        F.lead("head").over(Window.partitionBy("share").orderBy(F.desc("range"))),
        "lower").alias("doc_id"))
    first = docs.select("doc_id", F.col("text").alias("first_text")).join(
        dimension(after), "doc_id").drop("doc_id").dropDuplicates(["range"])
    within = Window.partitionBy("range").orderBy(F.desc("doc_id"), "text")
    return (docs.withColumn("next_text", F.lead("text").over(within))
            .join(first, "range", "left")
            .select("doc_id", "text",
                    F.coalesce("next_text", "first_text", F.lit("")).alias("next_text")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, and how alike they are.

    The edited text has the last third of its characters replaced by the first
    ones of the next document, in descending order of ids. Returns ``(doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``. A null text counts as empty; two texts without words are
    alike. Rows of one id follow each other in the order of their texts. An
    empty table gives no rows; other columns are ignored.
    """
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - third),
                      F.substring("next_text", F.lit(1), third))
    texts = with_next_text(docs).withColumn("edited", edited)
    text, new, after = F.col("text"), F.col("edited"), F.col("next_text")
    sketched = texts.withColumns({
        "own": sketch(text), "own_edited": sketch(new), "own_next": sketch(after)})
    return sketched.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("own_edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("own_edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("own_next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited and other texts."""
    return compare_with_edits(documents(spark, tables_dir))
