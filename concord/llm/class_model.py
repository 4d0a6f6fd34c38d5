"""Language model scores from a Brown class-based bigram model.

Every word has a class; a text's probability is that of each class after the
one before it, times that of the word within its class. Classes come from
exchange clustering. The most frequent words are exchanged one by one to start
with. Then, in a few passes over the corpus, every word moves to the class that
makes its own neighbours most likely, given the classes of all other words. The
number of classes grows with the vocabulary.

Words that are too rare for a table of bounded size are joined by shuffle, so
every word has its own class and its exact count at any size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.tables import documents, staged, utf8

# Most words whose counts and classes every task holds; the others are joined.
KNOWN_WORDS = 1_000_000
# Frequent words for each class that are exchanged one by one to start with.
FIRST_WORDS = 8
EXCHANGE_PASSES = 8
# Passes over the corpus in which every known word may move.
PASSES = 2
# Groups of words by their last three bytes, and the weight of a group's other
# words when one of its words chooses a class.
ENDINGS = 1 << 12
ENDING_WEIGHT = 5.0
# Words or pairs that a task holds before it adds them up and passes them on.
HELD = 1 << 21
# Tokens and texts that a task works on at once.
PORTION, TEXTS = 1 << 18, 500
# Counts of neighbours that a task multiplies by the gains of all classes at once.
SIDES = 10_000
# Entries of the table that finds most known words at once.
SLOTS = 1 << 22
# Words, and bytes of the longest one, that a worker remembers.
REMEMBERED, LONGEST = 300_000, 100


def held_out(id_col: str = "doc_id"):
    """The fifth of ids that the model never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(False))


def word_key(word: bytes) -> int:
    """A negative number for each word, which also tells its ending."""
    high = xxhash.xxh3_64_intdigest(word) >> 13
    return -1 - (high * ENDINGS + zlib.crc32(word[-3:]) % ENDINGS)


def ending(keys: np.ndarray) -> np.ndarray:
    return (-1 - keys) % ENDINGS


class WordKeys(dict):
    """Keys of the words that a worker has seen, up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = key
        return key


_KEYS = WordKeys()


def text_keys(text: bytes) -> np.ndarray:
    """Keys of the words of a text, and 0 for its end."""
    words = text.lower().split()
    return np.fromiter(chain(map(_KEYS.__getitem__, words), (0,)), np.int64, len(words) + 1)


class Places:
    """Finds keys among the sorted ``known`` ones.

    Each slot of a table names the most frequent word that falls into it, which
    settles nearly all words in one step; the others are searched for.
    """

    def __init__(self, known: np.ndarray, counts: np.ndarray):
        self.known = known
        self.slots = np.zeros(SLOTS, dtype=np.int32)
        order = np.argsort(counts, kind="stable")
        self.slots[self.slot(known[order])] = order

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys // ENDINGS) & (SLOTS - 1)

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, from 1, or else the key itself."""
        if not len(self.known):
            return keys
        at = self.slots[self.slot(keys)]
        other = np.flatnonzero(self.known[at] != keys)
        at[other] = np.minimum(np.searchsorted(self.known, keys[other]), len(self.known) - 1)
        return np.where(self.known[at] == keys, at + 1, keys)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, passes: int = EXCHANGE_PASSES) -> np.ndarray:
    """Assign units to classes so that class bigrams make ``pairs`` most likely.

    ``pairs[a, b]`` counts unit ``b`` after ``a``. Unit 0 keeps class 0 alone.
    Each unit in turn moves to the class with the best likelihood, until a
    pass moves none.
    """
    units, total = len(pairs), pairs.sum(axis=0) + pairs.sum(axis=1)
    order = [u for u in np.argsort(-total, kind="stable").tolist() if u and total[u]]
    own = np.zeros(units, dtype=np.int64)
    own[1:] = 1 + np.arange(units - 1) % (classes - 1)
    for k, unit in enumerate(order):
        own[unit] = 1 + k % (classes - 1)
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member
    joint = member.T @ after
    for _ in range(passes):
        moved = 0
        for unit in order:
            a, itself = own[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[a] -= itself
            left[a] -= itself
            joint[a] -= right
            joint[:, a] -= left
            joint[a, a] -= itself
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            gain = ((_xlogx(joint + right) - _xlogx(joint)).sum(axis=1)
                    + (_xlogx(joint.T + left) - _xlogx(joint.T)).sum(axis=1))
            both = joint.diagonal()
            gain += (_xlogx(both + right + left + itself) + _xlogx(both)
                     - _xlogx(both + right) - _xlogx(both + left))
            gain -= (_xlogx(rows + left + right.sum() + itself) - _xlogx(rows + left)
                     + _xlogx(columns + right + left.sum() + itself) - _xlogx(columns + right))
            gain[0] = -np.inf
            b = int(np.argmax(gain))
            b = a if gain[b] <= gain[a] + 1e-9 else b
            joint[b] += right
            joint[:, b] += left
            joint[b, b] += itself
            if a != b:
                moved += 1
                own[unit] = b
                after[:, a] -= pairs[:, unit]
                after[:, b] += pairs[:, unit]
                before[:, a] -= pairs[unit]
                before[:, b] += pairs[unit]
        if not moved:
            break
    return own


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)``: key and occurrences of each word."""
    def added(texts: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(texts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in batches:
            for text in utf8(batch.column(0)):
                texts.append(text_keys(text))
                held += len(texts[-1])
                if held > HELD:
                    yield added(texts)
                    texts, held = [], 0
        if texts:
            yield added(texts)

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, n long")
            .where("word < 0").groupBy("word").agg(F.sum("n").alias("n")))


def least_known_count(counts: DataFrame) -> int:
    """The least count for which at most ``KNOWN_WORDS`` words occur as often."""
    power = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(power.alias("power")).agg(
        F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("least")).collect()
    words, least = 0, 1 << 62
    for row in sizes:
        words += row["words"]
        if words > KNOWN_WORDS:
            break
        least = row["least"]
    return least


def tokenised(docs: DataFrame, known: np.ndarray, counts: np.ndarray, id_col: str,
              text_col: str) -> DataFrame:
    """``(id_col, row, held_out, tokens)``: each text's tokens with its end, and a row number."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, row = Places(known, counts), TaskContext.get().partitionId() << 33
        for batch in (whole.slice(start, TEXTS) for whole in batches
                      for start in range(0, len(whole), TEXTS)):
            own = [text_keys(text) for text in utf8(batch.column(2))]
            ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
            rows = pa.array(np.arange(row, row + len(own)))
            row += len(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), rows, batch.column(1), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(places.tokens(np.concatenate(own))))],
                [id_col, "row", "held_out", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, held_out(id_col).alias("held_out"), F.col(text_col).cast("string")
                       ).mapInArrow(encode, f"`{id_col}` {kind}, row long, held_out boolean, "
                                            "tokens array<long>")


def steps(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a column of texts, each with the one before it.

    Each text ends with token 0, which also stands before its first word.
    """
    tokens = column.flatten().to_numpy(zero_copy_only=False)
    return np.r_[0, tokens[:-1]][:len(tokens)], tokens


def portions(batches: Iterator[pa.RecordBatch], column: str = "tokens",
             most: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of list entries, or of one longer list."""
    for batch in batches:
        ends, start = np.cumsum(batch.column(column).value_lengths()), 0
        while start < len(batch):
            full = (ends[start - 1] if start else 0) + (most or PORTION)
            stop = max(start + 1, int(np.searchsorted(ends, full, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def labels(own: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Classes of known tokens; -1 for rare words and those without a class yet."""
    return np.where(tokens < 0, -1, own[np.maximum(tokens, 0)])


def known_steps(texts: DataFrame, own: np.ndarray, size: int) -> np.ndarray:
    """How often each class of known words follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in portions(batches):
            a, b = (labels(own, side) for side in steps(batch.column("tokens")))
            both = (a >= 0) & (b >= 0)
            total += np.bincount(a[both] * size + b[both], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    return square(texts.select("tokens").mapInArrow(count, "pair long, n long")
                  .groupBy("pair").agg(F.sum("n").alias("n")), size)


def square(pairs: DataFrame, size: int) -> np.ndarray:
    found, total = pairs.toArrow(), np.zeros(size * size)
    total[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return total.reshape(size, size)


def neighbours(texts: DataFrame, own: np.ndarray, size: int, rare: bool) -> DataFrame:
    """``(word, sides)``: how often a word has a neighbour of each class.

    A side is the class of the word after it, or ``size`` more than the class of
    the word before it; each count is multiplied by ``2 * size`` and added to its
    side. Rare words are left out unless ``rare``.
    """
    def counted(word: np.ndarray, side: np.ndarray, n: np.ndarray | int) -> pa.RecordBatch:
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
        return pa.RecordBatch.from_arrays(
            [pa.array(word[first]), pa.ListArray.from_arrays(
                pa.array(np.r_[first, len(word)].astype(np.int32)),
                pa.array(n * (2 * size) + side))], ["word", "sides"])

    def added(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return counted(pairs // (2 * size), pairs % (2 * size), n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs = [], 0
        for batch in portions(batches):
            a, b = steps(batch.column("tokens"))
            for word, beside, first in ((a, b, 0), (b, a, size)):
                side = labels(own, beside)
                placed = side >= 0
                common = placed & (word > 0)
                held.append(word[common] * (2 * size) + side[common] + first)
                pairs += len(held[-1])
                if rare:
                    seldom = np.flatnonzero(placed & (word < 0))
                    seldom = seldom[np.argsort(word[seldom])]
                    yield counted(word[seldom], side[seldom] + first, 1)
            if pairs > HELD:
                yield added(held)
                held, pairs = [], 0
        if held:
            yield added(held)

    return texts.select("tokens").mapInArrow(count, "word long, sides array<long>")


def choose(sides: DataFrame, known: np.ndarray, own: np.ndarray, joint: np.ndarray) -> DataFrame:
    """``(word, class)``: the class that makes a word's neighbours most likely.

    The classes of known words with the same ending count as a first guess.
    """
    size = len(joint)
    after = np.log((joint + 0.5) / (joint.sum(axis=1, keepdims=True) + 0.5 * size))
    gain = np.r_[after.T, after - np.log(joint.sum(axis=0) + 1)]
    keys = np.r_[0, known]
    placed = own > 0
    guess = np.zeros((ENDINGS, size))
    np.add.at(guess, (ending(keys[placed]), own[placed]), 1)
    share = (guess.sum(axis=0) + 0.5) / (guess.sum() + 0.5 * size)
    guess = np.log(guess + ENDING_WEIGHT * share)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in portions(batches, "sides", SIDES):
            sides = batch.column("sides")
            word = np.repeat(batch.column("word").to_numpy(), sides.value_lengths().to_numpy())
            n, side = np.divmod(sides.flatten().to_numpy(), 2 * size)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            total = np.add.reduceat(gain[side] * n[:, None], starts)
            words = word[starts]
            if last is not None and last == words[0]:
                total[0] += left
            elif last is not None:
                words, total = np.r_[last, words], np.r_[left[None], total]
            last, left = words[-1], total[-1]
            yield best(words[:-1], total[:-1])
        if last is not None:
            yield best(np.array([last]), left[None])

    def best(words: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        total = total + guess[ending(np.where(words < 0, words, keys[np.maximum(words, 0)]))]
        return pa.RecordBatch.from_arrays(
            [pa.array(words), pa.array((1 + total[:, 1:].argmax(axis=1)).astype(np.int32))],
            ["word", "class"])

    return (sides.repartition("word").sortWithinPartitions("word")
            .mapInArrow(pick, "word long, class int"))


@dataclass
class Classes:
    """Known words with their counts and classes, and a table of the rare ones.

    ``own[0]`` is the class of ends of texts. Words that the training texts
    don't hold have the class of their ending in ``unseen``.
    """

    known: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    unseen: np.ndarray
    rare: DataFrame
    size: int


def cluster(texts: DataFrame, rare: DataFrame, known: np.ndarray,
            known_counts: np.ndarray, kinds: int) -> Classes:
    """Give every word of the training ``texts`` a class."""
    size = 2 + int(2 * kinds ** 0.25)
    first = np.argsort(-known_counts, kind="stable")[:FIRST_WORDS * size]
    units = np.full(1 + len(known), -1)
    units[0] = 0
    units[1 + first] = 1 + np.arange(len(first))
    own = np.r_[exchange(known_steps(texts, units, 1 + len(first)), size), -1][units]
    for k in range(PASSES):
        chosen = choose(neighbours(texts, own, size, rare=k == PASSES - 1), known, own,
                        known_steps(texts, own, size))
        if k == PASSES - 1:
            chosen = staged(chosen, "word-classes")
        found = chosen.where("word > 0").toArrow()
        own[found.column("word").to_numpy()] = found.column("class").to_numpy()
    placed = own > 0
    by_ending = np.zeros((ENDINGS, size))
    np.add.at(by_ending, (ending(np.r_[0, known][placed]), own[placed]), 1)
    unseen = (by_ending + 1e-3 * by_ending.sum(axis=0) / max(1, by_ending.sum()))[:, 1:].argmax(axis=1) + 1
    own = np.where(own < 0, unseen[ending(np.r_[0, known])], own)
    return Classes(known, known_counts, own, unseen,
                   rare.join(chosen.where("word < 0"), "word", "left"), size)


def words_in_classes(model: Classes) -> np.ndarray:
    """How many words of the training texts each class has."""
    total = np.bincount(model.own[1:], minlength=model.size)
    guessed = F.when(F.col("class").isNull(), F.pmod(-1 - F.col("word"), F.lit(ENDINGS)))
    for row in model.rare.groupBy("class", guessed.alias("ending")).count().collect():
        at = row["class"] if row["ending"] is None else model.unseen[row["ending"]]
        total[at] += row["count"]
    return total


def rare_steps(texts: DataFrame, model: Classes) -> DataFrame:
    """``(row, held_out, a, b, n)``: classes of each step from or to a rare word.

    ``n`` is the count of the word stepped to if it is rare, or else null.
    """
    own, unseen = model.own, model.unseen

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            a, b = steps(batch.column("tokens"))
            at = np.flatnonzero((a < 0) | (b < 0))
            text = np.repeat(np.arange(len(batch)), batch.column("tokens").value_lengths().to_numpy())[at]
            a, b = (np.where(side < 0, side, own[np.maximum(side, 0)]) for side in (a[at], b[at]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                 pa.array(a), pa.array(b)], ["row", "held_out", "a", "b"])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.where(side >= 0, side, np.where(found >= 0, found, unseen[ending(side)]))
                    for side, found in ((batch.column(2).to_numpy(), batch.column(4).to_numpy()),
                                        (batch.column(3).to_numpy(), batch.column(5).to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(a), pa.array(b), batch.column(6)],
                ["row", "held_out", "a", "b", "n"])

    # Row numbers are never negative: as keys they match no word and spread evenly.
    key = lambda side: F.when(F.col(side) < 0, F.col(side)).otherwise(F.col("row"))
    rare = model.rare.select("word", F.coalesce("class", F.lit(-1)).alias("class"), "n")
    return (texts.select("row", "held_out", "tokens")
            .mapInArrow(find, "row long, held_out boolean, a long, b long")
            .withColumns({"key_a": key("a"), "key_b": key("b")})
            .join(rare.select(F.col("word").alias("key_a"), F.col("class").alias("class_a")),
                  "key_a", "left")
            .join(rare.select(F.col("word").alias("key_b"), F.col("class").alias("class_b"), "n"),
                  "key_b", "left")
            .select("row", "held_out", "a", "b", F.coalesce("class_a", F.lit(-1)),
                    F.coalesce("class_b", F.lit(-1)),
                    F.when(F.col("b") < 0, F.coalesce("n", F.lit(0))))
            .mapInArrow(label, "row long, held_out boolean, a long, b long, n long"))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class-model and unigram log10 probabilities of every text.

    Both models learn from the texts outside the held-out fifth. Returns
    ``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)``.
    Tokens are the words and one end for each text, so a null or empty text has
    one token. Repeated rows keep their own row and count as often as they
    occur; an empty table gives no rows, and other columns are ignored.
    """
    train = docs.where(~held_out(id_col))
    counts = staged(count_words(train, text_col), "word-counts")
    least = least_known_count(counts)
    top = counts.where(F.col("n") >= least).orderBy("word").toArrow()
    known, known_counts = (top.column(c).to_numpy() for c in ("word", "n"))
    texts = staged(tokenised(docs, known, known_counts, id_col, text_col), "tokens")
    n_texts = texts.where("NOT held_out").count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = words + n_texts

    model = cluster(texts.where("NOT held_out"), counts.where(F.col("n") < least),
                    known, known_counts, kinds)
    own, size = model.own, model.size
    rare = staged(rare_steps(texts, model), "rare-steps")
    joint = known_steps(texts.where("NOT held_out"), own, size) + square(
        rare.where("NOT held_out").groupBy((F.col("a") * size + F.col("b")).alias("pair"))
        .agg(F.count("*").alias("n")), size)
    step = np.log10((joint + 0.5) / (joint.sum(axis=1, keepdims=True) + 0.5 * size))
    kinds_of = words_in_classes(model)
    # Each class leaves room for one word that the training texts don't hold.
    step -= np.r_[0.0, np.log10(joint.sum(axis=0) + 0.5 * (kinds_of + 1))[1:]]
    word_log = np.r_[0.0, np.log10(known_counts + 0.5)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            a, b = steps(batch.column("tokens"))
            lengths = batch.column("tokens").value_lengths().to_numpy()
            text = np.repeat(np.arange(len(batch)), lengths)
            seen = b >= 0
            both = seen & (a >= 0)
            sums = [np.bincount(text[seen], minlength=len(batch)),
                    np.bincount(text, np.where(seen, word_log[np.maximum(b, 0)], 0), len(batch)),
                    np.bincount(text, np.where(both, step[labels(own, a), labels(own, b)], 0),
                                len(batch))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(lengths.astype(np.int64)), *map(pa.array, sums)],
                [id_col, "row", "held_out", "n_tokens", "seen", "log", "steps"])

    def add_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(step[batch.column(1).to_numpy(), batch.column(2).to_numpy()]),
                 batch.column(3)], ["row", "step", "n"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = texts.mapInArrow(score, f"`{id_col}` {kind}, row long, held_out boolean, "
                                     "n_tokens long, seen long, log double, steps double")
    rest = (rare.select("row", "a", "b", "n").mapInArrow(add_steps, "row long, step double, n long")
            .groupBy("row").agg(F.sum("step").alias("rare_steps"),
                                F.count_if(F.col("n") > 0).alias("rare_seen"),
                                F.sum(F.log10(F.col("n") + 0.5)).alias("rare_log")))
    words_log = F.col("log") + F.coalesce("rare_log", F.lit(0.0))
    unigram = float(np.log10(tokens + 0.5 * (kinds + (n_texts > 0) + 1)))
    return scored.join(rest, "row", "left").select(
        id_col, "held_out", "n_tokens",
        (F.col("seen") - int(n_texts == 0) + F.coalesce("rare_seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (words_log + float(np.log10(n_texts + 0.5)) - F.col("n_tokens") * unigram).alias("base_score"),
        (words_log + F.col("steps") + F.coalesce("rare_steps", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, to find texts unlike the rest of the corpus."""
    return score_documents(documents(spark, tables_dir))
