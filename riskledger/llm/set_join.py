"""Groups of documents linked by similar sets of word shingles.

Two sets reach a Jaccard threshold only if they share one of their first few
shingles, in any order common to all sets; frequent shingles are put last. An
index lists, for each of those shingles, the sets that have it, in blocks of
equal set size and position. Size and position bound the similarity of two
sets, so most pairs of blocks are skipped unread.

Large groups of near copies would still give all their pairs. But the answers
of a set follow from those of a very similar one: once a set is linked to the
leader of its list, they have one answer, and only pairs of sets from
different groups are still looked at. Every pair that could link two groups
is compared exactly, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.bit_filter import bits_of, passing
from riskledger.llm.texts import LOWER, blocks, flat, mix, running_hash, shingles, span_hash, words
from riskledger.llm.workers import ship_package
from riskledger.operators.graph import connected_components
from riskledger.session import work_path

#: Counters by which frequent shingles are told from rare ones. Each is one
#: byte in the end (4 MB in all); more of them tell more shingles apart.
COUNTERS = 1 << 22
#: Bytes of text whose shingles a worker holds at a time.
BLOCK = 250_000
#: Counters that travel in one row.
PART = 1 << 14


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text. A text of fewer words than
    ``width`` has one shingle of them all, one without words none."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    word = span_hash(running_hash(data), starts, ends)
    every = shingles(word, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield np.unique(every[a:b - width + 1] if b - a >= width else shingles(word[a:b], b - a) if b > a else every[:0])


def by_rarity(shingle: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The hashes with the class of their frequency before them, sorted. The
    sign bit stays free, so that Spark orders them alike."""
    return np.sort(classes[shingle >> np.uint64(42)].astype(np.uint64) << np.uint64(58) | shingle >> np.uint64(6))


def frequency_classes(texts: DataFrame, width: int) -> np.ndarray:
    """For each counter a class from 0 to 31 by the logarithm of its count.

    A task counts up to 255 by itself, which is enough to put frequent
    shingles last; the order only has to be the same for all sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                every = np.concatenate([*shingle_sets(block.column("text"), width)])
                counter, times = np.unique((every >> np.uint64(42)).astype(np.uint32), return_counts=True)
                total[counter] += times.astype(np.uint32)
        parts = np.minimum(total, 255).astype(np.uint8).reshape(-1, PART)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total.setdefault(part, np.zeros(PART, np.int64))
                total[part] += np.frombuffer(counts, np.uint8)
        classes = [np.minimum(1.5 * np.log2(n + 1), 31).astype(np.uint8).tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int32()), pa.array(classes, pa.binary())], ["part", "classes"])

    found = (texts.select("text").mapInArrow(count, "part int, counts binary").repartition("part")
             .mapInArrow(add, "part int, classes binary").toArrow().sort_by("part"))
    return np.frombuffer(b"".join(found["classes"].to_pylist()) or bytes(COUNTERS), np.uint8)


def lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` per row.

    Words are split at white space with A-Z lower-cased; a document's set has
    its distinct shingles of ``width`` words. Documents are linked when their
    sets have at least ``percent`` of their union in common, and a component
    is named by the smallest id that links lead to. A document without words
    is linked with none. Rows of equal id count as linked; a row without an id
    has no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    share = spark.sparkContext.broadcast
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))

    def store(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name, fresh=True)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    classes = share(frequency_classes(rows, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                sets = [by_rarity(s, classes.value) for s in shingle_sets(block.column("text"), width)]
                digests = [pa.array(np.array([f(s) for s in sets], np.uint64).view(np.int64)) for f in (
                    lambda s: s.sum(dtype=np.uint64), lambda s: mix(s).sum(dtype=np.uint64))]
                first = [s[:len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array([len(s) for s in sets], pa.int64()), *digests, lists(first)],
                    ["id", "n", "d1", "d2", "first"])

    signed = store(rows.mapInArrow(sign, "id long, n long, d1 long, d2 long, first array<long>"), "shingle-prefixes")
    # Equal sets go on as one, under their smallest id.
    key = ["d1", "d2", "n"]
    filled = signed.filter("n > 0 AND id IS NOT NULL")
    leaders = filled.groupBy(*key).agg(F.min("id").alias("set"))
    firsts = store(filled.join(leaders, key).filter("id = set").select("set", "n", "first").distinct(), "first-shingles")
    own = firsts.select("set", "n", F.posexplode("first").alias("at", "shingle"))
    shared = own.groupBy("shingle").count().filter("count > 1").select("shingle")
    index = store(own.join(shared, "shingle").distinct(), "shingle-index")

    def sets_of(known: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(passing(known.value, batch.column("hash").to_numpy())))
                for block in blocks(batch, "text", BLOCK):
                    yield pa.RecordBatch.from_arrays(
                        [block.column("id"), lists([*shingle_sets(block.column("text"), width)])], ["set", "shingles"])

        return (rows.filter("id IS NOT NULL").withColumn("hash", F.xxhash64("id"))
                .mapInArrow(run, "set long, shingles array<long>"))

    def near(a: str, b: str) -> Column:
        """Whether size and position leave two sets a chance, when this is the
        first shingle that they share."""
        left = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
        return (100 + percent) * left >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    def compare(pairs: DataFrame) -> DataFrame:
        """``a, b, linked`` for those pairs of sets that their first shingles
        leave a chance. Only the texts of these are cut again."""
        a, b = (firsts.toDF(side, f"n_{side}", f"first_{side}") for side in "ab")
        end = F.least(F.element_at("first_a", -1), F.element_at("first_b", -1))
        both = F.size(F.array_intersect("first_a", "first_b"))
        # Up to where the shorter list ends, what only one has is missing in the other.
        most = F.least(*(F.col(f"n_{side}") - F.size(F.filter(f"first_{side}", lambda x: x <= end)) + both for side in "ab"))
        pairs = store(pairs.join(a, "a").join(b, "b").filter((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
                      .select("a", "b"), "shingle-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        sets = store(sets_of(share(bits_of(wanted, F.xxhash64("set")))).join(wanted, "set", "left_semi"), "shingle-sets")
        left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
        both = F.size(F.array_intersect("left", "right"))
        union = F.size("left") + F.size("right") - both
        return pairs.join(left, "a").join(right, "b").select("a", "b", (100 * both >= percent * union).alias("linked"))

    group = index.select("set").distinct().withColumn("group", F.col("set"))
    tested = []
    for turn in range(2):
        # The leader of a list has the fewest rarer shingles of its own; the
        # second time others lead. Sets of very different size have other lists.
        entries = index.join(group, "set").withColumn("size", F.floor(F.log2("n") * 2))
        rank = F.struct("at", "set") if turn == 0 else F.struct(F.xxhash64("group"), F.col("at"), F.col("set"))
        leader = F.struct(rank.alias("rank"), "n", "at", "set", "group")
        heads = entries.groupBy("shingle", "size").agg(F.min(leader).alias("x")).select("shingle", "size", "x.*").drop("rank")
        met = entries.alias("x").join(heads.alias("y"), ["shingle", "size"]).filter(near("x", "y")).filter("x.group <> y.group")
        votes = met.groupBy(F.col("x.set").alias("a"), F.col("y.set").alias("b"), F.col("y.group").alias("to")).count()
        best = votes.groupBy("a").agg(F.max(F.struct("count", (-F.col("b")).alias("first"), "b", "to")).alias("x")).select("a", "x.b", "x.to")
        done = store(compare(best.select("a", "b")), "compared")
        tested.append(done)
        # A linked set takes over its leader's group; that both are in one
        # component is all that the label has to say.
        moved = done.filter("linked").select(F.col("a").alias("set"), "b").join(group.toDF("b", "to"), "b").select("set", "to")
        group = store(group.join(moved, "set", "left").select("set", F.coalesce("to", "group").alias("group")), "set-groups")
        group = store(group.alias("x").join(group.toDF("group", "next"), "group", "left").select(
            "set", F.coalesce("next", "group").alias("group")), "set-groups")

    entries = index.join(group, "set")
    block = ["shingle", "n", "at"]
    mixed = entries.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high").select("shingle")
    entries = store(entries.join(mixed, "shingle"), "open-lists")
    table = entries.groupBy(*block).agg(F.min("group").alias("low"), F.max("group").alias("high"))
    meet = table.alias("x").join(table.alias("y"), "shingle").filter(
        "(x.n, x.at) <= (y.n, y.at) AND NOT (x.low = x.high AND y.low = y.high AND x.low = y.low)").filter(near("x", "y"))
    meet = meet.select("shingle", *(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "xy" for c in ("n", "at")))
    left = entries.toDF(*("shingle" if c == "shingle" else f"{c}_x" for c in entries.columns))
    right = entries.toDF(*("shingle" if c == "shingle" else f"{c}_y" for c in entries.columns))
    rest = (meet.join(left, ["shingle", "n_x", "at_x"]).join(right, ["shingle", "n_y", "at_y"]).filter("group_x <> group_y")
            .select(F.least("set_x", "set_y").alias("a"), F.greatest("set_x", "set_y").alias("b")).distinct())
    for done in tested:
        rest = rest.join(done.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    links = compare(rest)
    for done in tested:
        links = links.union(done)
    components = connected_components(links.filter("linked"))
    named = leaders.join(components.toDF("set", "component"), "set", "left").select(
        *key, F.coalesce("component", "set").alias("component_id"))
    return signed.join(named, key, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
