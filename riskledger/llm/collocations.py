"""Phrases whose words come together more often than apart.

Frequent phrases are mined in Toivonen's way. A sample of the documents
proposes phrases. One pass over all documents then counts, exactly, every
phrase whose two shorter parts were proposed: the proposals and their negative
border. If some frequent phrase was not proposed, phrases that contain it may
be missing, so a further pass counts whatever can still be frequent by all
that is known. The sample thus decides how long this takes and never what is
found.

While counting, phrases are 64-bit hashes. The frequent ones get their texts
back in a last pass, and are scored as ordinary rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.bit_filter import bits_of, passing
from riskledger.llm.stages import stored
from riskledger.llm.texts import LOWER, blocks, flat, mix, running_hash, shingles, span_hash, words
from riskledger.llm.workers import ship_package

#: Bytes that end a piece of text, and those between its words.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = np.zeros(256, bool)
BETWEEN[[*b" \t"]] = True
#: One document in so many proposes phrases, if it has them this often.
SAMPLE, OFTEN = 8, 2
#: Bytes of text that a worker looks at a time, and distinct phrases that it
#: counts before it passes them on.
BLOCK, HELD = 1_000_000, 2_000_000


#: Most bits of a filter of phrases (32 MB).
BITS = 1 << 28


class Phrases:
    """The phrases of up to ``longest`` words of a block of texts. ``keys[k]``
    has the hash of the phrase of k words that begins at each word, with k in
    its top bits, and ``whole[k]`` whether that ends within the piece. The
    phrase of no words stands for the language, so its count is that of all
    words."""

    def __init__(self, block: pa.RecordBatch, longest: int):
        data, offsets = flat(block.column("text"))
        self.data = LOWER[data]
        ends = ENDS[self.data]
        self.starts, self.ends, first = words(self.data, offsets, ~(ends | BETWEEN[self.data]))
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        piece = np.append(0, np.cumsum(ends))[self.starts] + self.text
        tags, bounds = flat(block.column("lang"))
        language = span_hash(running_hash(tags), bounds[:-1], bounds[1:])[self.text]
        word = span_hash(running_hash(self.data), self.starts, self.ends)
        self.keys, self.whole = [mix(language) >> np.uint64(3)], [np.ones(len(word), bool)]
        for k in range(1, longest + 1):
            n = max(len(word) - k + 1, 0)
            key, whole = np.zeros(len(word), np.uint64), np.zeros(len(word), bool)
            key[:n] = (shingles(word, k) ^ language[:n]) >> np.uint64(3) | np.uint64(k << 61)
            whole[:n] = piece[k - 1:] == piece[:n]
            self.keys.append(key)
            self.whole.append(whole)

    def parts(self, fits: np.ndarray, k: int) -> np.ndarray:
        """Whether both phrases of k - 1 words in each one of k words fit."""
        return self.whole[k] & fits & np.append(fits[1:], False)

    def proposed(self, proposals: np.ndarray) -> list[np.ndarray]:
        """For each k, the phrases whose parts were proposed."""
        counted = self.whole[:2]
        for k in range(2, len(self.keys)):
            counted.append(self.parts(counted[k - 1] & passing(proposals, self.keys[k - 1]), k))
        return counted

    def possible(self, counted: list[np.ndarray], frequent: np.ndarray) -> list[np.ndarray]:
        """For each k, the phrases that are frequent or may be, as nothing in
        them is known to be rare."""
        open_ = [self.whole[0]]
        for k in range(1, len(self.keys)):
            open_.append((self.parts(open_[k - 1], k) if k > 1 else self.whole[1]) & (~counted[k] | passing(frequent, self.keys[k])))
        return open_

    def phrase(self, at: int, k: int) -> bytes:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[at:at + k], self.ends[at:at + k], strict=True))


class Tally:
    """Counts of keys, for a bounded number of them at a time."""

    def __init__(self) -> None:
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(np.unique(keys, return_counts=True))
        if sum(len(k) for k, _ in self.held) > HELD:
            self.merge()
            if len(self.held[0][0]) > HELD // 2:
                yield from self.rest()

    def merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip(*self.held, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        self.held = [(keys[first], np.add.reduceat(counts, first) if len(first) else counts)]

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            self.merge()
            keys, counts = self.held.pop()
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])


def count_phrases(texts: DataFrame, longest: int, choose: Callable[[Phrases], list[np.ndarray]]) -> DataFrame:
    """``key, count`` of the phrases that ``choose`` marks for each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                found = Phrases(block, longest)
                yield from tally.add(np.concatenate([k[chosen] for k, chosen in zip(found.keys, choose(found), strict=True)]))
        yield from tally.rest()

    return texts.mapInArrow(run, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def filter_of(keys: DataFrame) -> np.ndarray:
    """A bit map with room for all keys, up to a size that every worker can
    hold; a fuller one lets more through and changes no result."""
    return bits_of(keys, F.col("key"), min(BITS, 1 << max(16, (16 * keys.count()).bit_length())))


def frequent_phrases(docs: DataFrame, longest: int = 4, support: int = 30, text_column: str = "text",
                     lang_column: str = "lang") -> DataFrame:
    """``lang, phrase, n_words, count`` of every phrase of up to ``longest``
    words that is found at least ``support`` times in a language. The phrase
    of no words has the count of all words.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends and these into
    words at blanks and tabs, with A-Z lower-cased. A null text is empty, a
    null language is ``und``, repeated rows count, other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(docs[lang_column].cast("string"), F.lit("und")).alias("lang"),
                        docs[text_column].cast("string").alias("text"))

    sample = count_phrases(texts.sample(1 / SAMPLE, seed=1), longest - 1, lambda found: found.whole)
    proposed: Broadcast = spark.sparkContext.broadcast(filter_of(stored(sample.filter(F.col("count") >= OFTEN).select("key"), "proposed-phrases")))

    counted = stored(count_phrases(texts, longest, lambda found: found.proposed(proposed.value)).filter(F.col("count") >= support), "frequent-phrases")
    frequent: Broadcast = spark.sparkContext.broadcast(filter_of(counted))

    def missed(keys: pa.Array) -> np.ndarray:
        keys = keys.to_numpy().view(np.uint64)
        k = keys >> np.uint64(61)
        return (k > 0) & (k < longest) & ~passing(proposed.value, keys)

    def failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(missed(batch.column("key"))))

    if not counted.mapInArrow(failures, counted.schema).isEmpty():
        def further(found: Phrases) -> list[np.ndarray]:
            before = found.proposed(proposed.value)
            return [possible & ~done for possible, done in zip(found.possible(before, frequent.value), before, strict=True)]

        more = count_phrases(texts, longest, further).filter(F.col("count") >= support)
        counted = stored(counted.union(more), "frequent-phrases")
        frequent = spark.sparkContext.broadcast(filter_of(counted))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = np.zeros(0, np.uint64)
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                found, languages = Phrases(block, longest), block.column("lang")
                every = [w & passing(frequent.value, k) for k, w in zip(found.keys, found.whole, strict=True)]
                at = np.concatenate([np.flatnonzero(x) for x in every])
                k = np.repeat(np.arange(longest + 1), [int(x.sum()) for x in every])
                keys, first = np.unique(np.concatenate([key[x] for key, x in zip(found.keys, every, strict=True)]), return_index=True)
                new = ~np.isin(keys, named, assume_unique=True)
                keys, at, k = keys[new], at[first[new]], k[first[new]]
                named = np.concatenate([named if len(named) < HELD else named[:0], keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), languages.take(pa.array(found.text[at])),
                     pa.array([found.phrase(*x) for x in zip(at.tolist(), k.tolist(), strict=True)], pa.binary()).cast(pa.string()),
                     pa.array(k.astype(np.int32))], ["key", "lang", "phrase", "n_words"])

    names = texts.mapInArrow(name, "key long, lang string, phrase string, n_words int").dropDuplicates(["key"])
    return counted.join(names, "key").select("lang", "phrase", "n_words", "count")


def collocations(phrases: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language, from the rows of
    :func:`frequent_phrases`: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times is cut in two parts, found ``l`` and ``r``
    times, where ``score = floor(2000000 * a / (l + r))`` is least. One that
    mostly stands inside a longer phrase, in ``covered_percent`` per cent of
    its places, is left out. Ties go to the more frequent phrase, then to the
    first in byte order.
    """
    phrases = stored(phrases, "phrases")
    several = phrases.filter("n_words > 1").withColumn("words", F.split("phrase", " ", -1))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    inside = several.filter("n_words > 2").select("lang", "count", "words", "n_words", F.explode(F.expr("sequence(2, n_words - 1)")).alias("size"))
    inside = inside.select("lang", "count", "words", "size", F.explode(F.expr("sequence(1, n_words - size + 1)")).alias("start"))
    covered = inside.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("count").alias("longer"))
    exact = "decimal(20, 0)"
    kept = several.join(covered, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer").cast(exact) < covered_percent * F.col("count").cast(exact)))

    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", "n_words", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right"))
    counts = phrases.filter("n_words > 0")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr(f"(2000000 * cast(a as {exact})) div (cast(l as {exact}) + cast(r as {exact}))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("x"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    first = best.select("lang", "phrase", "a", "x.l", "x.r", "x.score").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return first.join(phrases.filter("n_words = 0").select("lang", F.col("count").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
