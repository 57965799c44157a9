"""Removes every long passage that the corpus has had before.

Each string of ``length`` bytes has a landmark, the least hash of its shorter
windows, which depends on nothing but the string. Strings that are equal
therefore meet at equal landmarks, and text around a landmark that occurs once
cannot repeat. What is left is dealt out by landmark in short pieces.

Every task cuts its pieces into shards and gives each a Burrows-Wheeler
transform. The transforms are merged without sorting all suffixes again: they
begin interleaved in any way, and one pass over the k bytes in front of the
suffixes refines the interleave from the order by h bytes to that by h + k.
The boundaries that appear on the way are the common prefixes. Suffixes that
stand alone between two of them are settled; those that still share a group
after ``length`` passes start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.bit_filter import bits_of, passing, sift
from riskledger.llm.texts import blocks, flat, running_hash, span_hash, window_hash
from riskledger.llm.workers import ship_package
from riskledger.session import work_path

#: Bytes of the windows whose least hash is a landmark.
WINDOW = 32
#: Bits of the map of repeated landmarks (16 MB).
LANDMARK_BITS = 1 << 27
#: Bytes of pieces that are merged at once, few enough for the cache of a core,
#: and their number of shards.
MERGE_BYTES, SHARDS = 60_000, 2
#: Bytes of text that are hashed at once, for the same reason.
BLOCK_BYTES = 250_000
#: Pieces that a task remembers, in 32 MB.
SEEN = 1 << 20
#: Most bytes by which one pass refines the interleave, a power of two.
STEP = 8


def landmarks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(text, start, end, landmark)`` of pieces: each holds the strings of
    ``length`` bytes, one after the other, that have the same landmark."""
    n = len(data) - length + 1  # strings, those across two texts included
    none = np.zeros(0, np.int64)
    if n < 1:
        return none, none, none, none.view(np.uint64)
    value = least = window_hash(running_hash(data), WINDOW)
    size, width = 1, length - WINDOW + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    # Of equal least windows the leftmost counts. The next string has another
    # one if its least hash differs or if that window was at its very start.
    new = np.ones(n + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (value[:n - 1] == least[:-1])
    long = np.flatnonzero(np.diff(offsets) >= length)
    new[offsets[long]] = new[offsets[long + 1] - length + 1] = True
    start = np.flatnonzero(new)
    start, after = start[:-1], start[1:]
    text = np.searchsorted(offsets, start, "right") - 1
    inside = np.flatnonzero(start + length <= offsets[text + 1])
    text, start, after = text[inside], start[inside], after[inside]
    return text, start - offsets[text], after - 1 + length - offsets[text], least[start]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by doubling the compared length."""
    bits = int(symbols.max() + 1).bit_length()
    key, step = symbols + 1, 1
    while 2 * step * bits < 64:  # the first keys hold as many symbols as fit
        near, key = key, key << step * bits
        key[:-step] |= near[step:]
        step *= 2
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if rank[order[-1]] == len(rank) - 1:
            return order
        key = rank * (len(rank) + 1)
        key[:-step] += rank[step:] + 1
        step *= 2


class Shard:
    """The Burrows-Wheeler transform of some strings: ``before`` has the byte in
    front of each suffix in order, plus one, and 0 where a string begins.
    ``order`` has the suffixes' places in the text."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) + 1 for s in strings])
        ends = np.cumsum(sizes) - 1
        symbols = np.full(int(sizes.sum()), len(strings), np.int64)
        inner = np.ones(len(symbols), bool)
        inner[ends] = False
        symbols[inner] += np.frombuffer(b"".join(strings), np.uint8)
        symbols[ends] = np.arange(len(strings))
        self.order = suffix_order(symbols)
        bytes_ = np.where(inner, symbols - len(strings) + 1, 0).astype(np.uint16)
        self.before = np.concatenate([[0], bytes_[:-1]]).astype(np.uint16)[self.order]

    def longer(self) -> np.ndarray:
        """For each suffix, the rank of the one that is a byte longer. Suffixes
        that begin with one byte are in the order of what follows it, so the
        transform alone tells the ranks."""
        inner = np.flatnonzero(self.before)
        rank = np.zeros(len(self.before), np.int64)
        rank[inner[np.argsort(self.before[inner], kind="stable")]] = np.arange(len(self.before) - len(inner), len(self.before))
        return rank


def further(front: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``front`` numbers the strings of some width in front of the suffixes in
    their order, with 0 where a text has less than that, and ``longer`` has the
    ranks of the suffixes that begin with them. Both for twice the width."""
    ahead = front.take(longer).astype(np.int64)
    both = np.where((ahead > 0) & (front > 0), ahead * (int(front.max()) + 1) + front, 0)
    found, number = np.unique(both, return_inverse=True)
    return number.astype(np.min_scalar_type(len(found))), longer.take(longer)


def merge(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffix, group)`` of the suffixes that begin with the same ``length``
    bytes as another one, in merged order. Suffixes are numbered by their place
    in the shards' texts, one after the other.

    The interleave says which shard, and which rank in it, comes next. Only
    the transforms refine it, by up to ``STEP`` bytes at once; places in the
    texts are looked up at the end."""
    base = np.cumsum([0, *(len(s.order) for s in shards)])[:-1]
    front = np.concatenate([s.before for s in shards])
    longer = np.concatenate([s.longer() + at for s, at in zip(shards, base, strict=True)])
    rank, group, step = np.arange(len(front)), np.zeros(len(front), np.int32), 1
    while length:
        if step < STEP and length % (2 * step) == 0:
            front, longer = further(front, longer)
            step *= 2
            continue
        length -= step
        before = front.take(rank)
        inner = np.flatnonzero(before)
        inner = inner.take(np.argsort(before.take(inner), kind="stable"))
        before, old, rank = before.take(inner), group.take(inner), longer.take(rank.take(inner))
        edge = np.ones(len(inner) + 1, bool)
        edge[1:-1] = (before[1:] != before[:-1]) | (old[1:] != old[:-1])
        group = np.cumsum(edge[:-1], dtype=np.int32)
        # A suffix alone in its group has its place, and so has all that extends it.
        open_ = np.flatnonzero(~(edge[:-1] & edge[1:]))
        rank, group = rank.take(open_), group.take(open_)
    places = np.concatenate([s.order + at for s, at in zip(shards, base, strict=True)])
    return places[rank], group


def repeats(pieces: list[tuple[int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """``(document, start, end)`` of the bytes in distinct ``(document, start,
    bytes)`` pieces whose string starts earlier in another one."""
    cut = -(-len(pieces) // SHARDS)
    parts = [pieces[k:k + cut] for k in range(0, len(pieces), cut)]
    shards = [Shard([p[2] for p in part]) for part in parts]
    suffix, group = merge(shards, length)
    if not len(suffix):
        return
    documents = np.array([p[0] for p in pieces])
    known = np.unique(documents)
    sizes = np.array([len(p[2]) + 1 for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.searchsorted(known, documents)[piece] << 40 | np.array([p[1] for p in pieces])[piece] + inside
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    first = np.repeat(np.minimum.reduceat(place[suffix], heads), np.diff(np.append(heads, len(group))))
    again = np.sort(suffix[place[suffix] > first])
    if len(again):
        begin = np.flatnonzero(np.concatenate([[True], np.diff(again) > 1]))
        for a, b in zip(again[begin].tolist(), again[np.append(begin[1:], len(again)) - 1].tolist(), strict=True):
            document, start, _ = pieces[piece[a]]
            yield document, start + int(inside[a]), start + int(inside[b]) + length


class SeenPieces:
    """Remembers the pieces of a task, each in the place that its digest gives,
    where a later one replaces it. A forgotten piece only means more to merge."""

    def __init__(self, size: int = SEEN):
        self.table = np.full((size, 4), np.iinfo(np.int64).max)

    def earlier(self, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        known = self.table[at]
        return ((known[:, :2] == rows[:, :2]).all(axis=1)
                & ((known[:, 2] < rows[:, 2]) | (known[:, 2] == rows[:, 2]) & (known[:, 3] < rows[:, 3])))

    def add(self, landmark: np.ndarray, digest: np.ndarray, document: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which pieces surely start earlier as well, in a smaller document or
        further ahead in the same one."""
        rows = np.stack([landmark.view(np.int64), digest.view(np.int64), document, start], axis=1)
        at = (digest % np.uint64(len(self.table))).astype(np.int64)
        settled = self.earlier(rows, at)
        new = np.flatnonzero(~settled)[::-1]  # of equal ones the first is written last, and stays
        self.table[at[new]] = rows[new]
        settled[new] = self.earlier(rows[new], at[new])
        return settled


def joined(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, end)`` of the runs that spans cover. Spans are in order
    of text and start; those that touch are one run."""
    if not len(text):
        return text, start, end
    reach = np.maximum.accumulate(end + (text << 40)) - (text << 40)
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (start[1:] > reach[:-1])]))
    return text[new], start[new], reach[np.append(new[1:], len(text)) - 1]


def drop_repeated_text(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_bytes, spans, kept`` per row: the UTF-8 length of the text, the
    removed ``(start, end)`` runs of bytes, and the bytes that are left.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or further ahead in the same
    one. Strings do not cross documents, and may overlap. A null text is
    empty. Rows of equal id count as one place, so a repeated row removes
    nothing from its twin; rows without an id stay whole. Other columns are
    ignored.
    """
    if length < WINDOW:
        raise ValueError(f"length must be at least {WINDOW}")
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))
    named = rows.filter("id IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [landmarks(*flat(block.column("text")), length)[3] for block in blocks(batch, "text", BLOCK_BYTES)]
            if found:
                landmark, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(landmark.view(np.int64)), pa.array(n)], ["landmark", "n"])

    repeated = (named.select("text").mapInArrow(count, "landmark long, n long").groupBy("landmark")
                .agg(F.sum("n").alias("n")).filter("n > 1"))
    known = spark.sparkContext.broadcast(bits_of(repeated, F.col("landmark"), LANDMARK_BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces at repeated landmarks. Of equal pieces only the first is sent
        on; for a later one it is settled that all of it repeats, so it needs
        to meet no other and has no bytes."""
        seen = SeenPieces()
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                data, offsets = flat(block.column("text"))
                text, start, end, landmark = landmarks(data, offsets, length)
                good = np.flatnonzero(passing(known.value, landmark))
                text, start, end, landmark = text[good], start[good], end[good], landmark[good]
                ids, begin = block.column("id").to_numpy(), offsets[text]
                settled = seen.add(landmark, span_hash(running_hash(data), begin + start, begin + end), ids[text], start)
                sent, raw = np.flatnonzero(~settled), data.tobytes()
                pieces = [raw[a:b] for a, b in zip((begin + start)[sent].tolist(), (begin + end)[sent].tolist(), strict=True)]
                runs = joined(text[settled], start[settled], end[settled])
                # Settled runs are dealt by their document, which spreads those of copies.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([landmark[sent].view(np.int64), ids[runs[0]]])),
                     pa.array(pieces + [None] * len(runs[0]), pa.binary()), pa.array(ids[np.concatenate([text[sent], runs[0]])], pa.int64()),
                     pa.array(np.concatenate([start[sent], runs[1]])), pa.array(np.concatenate([end[sent], runs[2]]))],
                    ["landmark", "piece", "id", "start", "end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple[int, int, int]] = []
        pieces: list[tuple[int, int, bytes]] = []
        size, begin, last = 0, 0, (None, None)

        def drop_lone() -> None:
            """A string cannot occur twice in a piece, so the only piece of a
            landmark has nothing to be compared with."""
            nonlocal size
            if len(pieces) - begin == 1:
                size -= len(pieces.pop()[2])

        for batch in batches:
            for landmark, piece, document, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if piece is None or (landmark, piece) == last:
                    if piece is None or (document, start) != pieces[-1][:2]:
                        spans.append((document, start, end))
                    continue
                if landmark != last[0]:
                    drop_lone()
                    if size > MERGE_BYTES:
                        spans += repeats(pieces, length)
                        pieces, size = [], 0
                    begin = len(pieces)
                pieces.append((document, start, piece))
                size, last = size + len(piece), (landmark, piece)
            yield pa.RecordBatch.from_pylist([dict(zip(("id", "start", "end"), s, strict=True)) for s in spans], schema)
            spans = []
        drop_lone()
        if pieces:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("id", "start", "end"), s, strict=True)) for s in repeats(pieces, length)], schema)

    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    pieces = named.mapInArrow(cut, "landmark long, piece binary, id long, start long, end long")
    spans = (pieces.repartition("landmark").sortWithinPartitions("landmark", "piece", "id", "start")
             .mapInArrow(find, "id long, start long, end long"))
    path = work_path(spark, "repeated-spans", fresh=True)
    spans.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")).write.parquet(path)
    found = spark.read.schema("id long, spans array<struct<start: long, end: long>>").parquet(path)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 2_000_000):
                data, offsets = flat(block.column("text"))
                spans = block.column("spans")
                text = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
                text, start, end = joined(text, *(c.to_numpy() for c in spans.flatten().flatten()))
                bounds = np.searchsorted(text, np.arange(len(spans) + 1))
                raw, starts, ends, kept = data.tobytes(), start.tolist(), end.tolist(), []
                for at, stop, a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    one = raw[at:stop]
                    kept.append(b"".join(one[x:y] for x, y in zip([0, *ends[a:b]], [*starts[a:b], len(one)], strict=True)))
                runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(start), pa.array(end)], fields=[*spans.type.value_type]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(np.diff(offsets)), runs.cast(spans.type), pa.array(kept, pa.binary())],
                    ["id", "n_bytes", "spans", "kept"])

    touched, whole = sift(rows, "id", found.select("id"))
    out = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    untouched = whole.select("id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                             F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("kept"))
    return touched.join(found, "id", "left").mapInArrow(remove, out).union(untouched).withColumnRenamed("id", id_column)
