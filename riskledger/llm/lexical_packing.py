"""Training sequences filled with documents that belong together.

Packing documents as they come puts unrelated texts into one window. Here each
window has a seed document, and a BM25 index gives the unused documents most
like it, which fill the rest of the window. The last one is cut where the
window ends; what is left of it is the seed of the next window.

The index is sharded. Documents are sorted by their rarest common terms, so
that similar ones lie side by side, and each task indexes and packs one run of
neighbours after the other. Term statistics are those of the whole corpus.
Terms are token ids: their number is that of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.bpe import BoundaryEncoder, gather, positions, token_bytes, worker_encoder
from riskledger.llm.stages import stored
from riskledger.llm.texts import blocks, flat, mix
from riskledger.llm.workers import ship_package

#: Tokens after which a shard ends with the current document.
SHARD_TOKENS = 1_000_000
#: Usual BM25 parameters: saturation of repeated terms, weight of the length.
K1, B = 1.2, 0.75


def pack_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists of numbers, given one after the other, as a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpack_lists(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """``(values, bounds)`` of a column of :func:`pack_lists`."""
    data, offsets = flat(column)
    return data.copy().view(kind), offsets // np.dtype(kind).itemsize


def terms_of(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, term, count)`` of the distinct terms of each document."""
    document = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    both, count = np.unique(document << np.uint64(32) | ids, return_counts=True)
    return (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.int64), count


class ShardIndex:
    """Inverted BM25 index of some documents, given as lists of token ids."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, idf: np.ndarray, mean_length: float):
        document, self.term, count = terms_of(ids, bounds)
        length = np.diff(bounds)[document]
        weight = idf[self.term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(self.term, kind="stable")
        self.document, self.weight = document[order], weight[order]
        self.posting = np.searchsorted(self.term[order], np.arange(len(idf) + 1))
        self.first = np.searchsorted(document, np.arange(len(bounds)))
        self.held = len(bounds) - 1  # documents with postings

    def drop_used(self, unused: np.ndarray) -> None:
        """Take the postings of used documents out of the index."""
        kept = unused[self.document]
        self.posting = np.append(0, np.cumsum(kept))[self.posting]
        self.document, self.weight = self.document[kept], self.weight[kept]
        self.held = np.count_nonzero(unused)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents, those that answer the terms of ``seed`` best
        first; ties and documents without a common term in their own order."""
        left = np.flatnonzero(unused)
        if 8 * len(left) < 7 * self.held:  # seldom enough to cost less than it saves
            self.drop_used(unused)
        terms = self.term[self.first[seed]:self.first[seed + 1]]
        at, _ = positions(self.posting[terms], self.posting[terms + 1])
        score = np.bincount(self.document.take(at), self.weight.take(at), len(unused))
        return left[np.argsort(-score[left], kind="stable")]


def fill_windows(index: ShardIndex, lengths: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece, with the
    sequences counted from 0. What does not fill a window at the end is cut
    into sequences whose lengths are powers of two, so nothing is padded."""
    unused = np.ones(len(lengths), bool)
    left, sequence, document, start = int(lengths.sum()), 0, 0, 0
    while left:
        room = window if left >= window else 1 << (left.bit_length() - 1)
        unused[document] = False
        offset, near = 0, None
        while True:
            n = min(int(lengths[document]) - start, room - offset)
            yield document, start, n, sequence, offset
            start, offset = start + n, offset + n
            if offset == room:
                break
            if near is None:  # the first document of a window is its seed
                near = map(int, index.neighbours(document, unused))
            document, start = next(near), 0
            unused[document] = False
        left, sequence = left - room, sequence + 1
        if start == lengths[document]:
            document, start = int(np.argmax(unused)), 0


def pack_similar(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and pack the tokens into sequences.

    One row per piece of a document: the id, ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (the place in
    the sequence). Every token is in exactly one piece. Sequences have
    ``window`` tokens; the last ones of a shard are shorter, with a power of
    two.

    A null or empty text is one end id. Equal rows and ids are packed as
    documents of their own, and so are rows without an id. Other columns are
    ignored. Write the result before using it twice: the shards, and so the
    sequences, can differ from one evaluation to the next.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    size = max(len(token_bytes(source)), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(source)  # one vocabulary, a few MB whatever the corpus
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    id_kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(BoundaryEncoder, shared.value)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids, bounds = encoder.encode_block(block.column("text"))
                ids = np.insert(ids.astype(kind), bounds[1:], end_id)
                yield pa.RecordBatch.from_arrays([block.column("id"), pack_lists(ids, bounds + np.arange(len(bounds)))], ["id", "ids"])

    coded = stored(rows.mapInArrow(encode, f"id {id_kind}, ids binary"), "encoded-documents")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, tokens = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for block in blocks(batch, "ids", 2 * SHARD_TOKENS):
                _, term, times = terms_of(*unpack_lists(block.column("ids"), kind))
                documents += np.bincount(term, minlength=size)
                tokens += np.bincount(term, times, size).astype(np.int64)
        term = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (term, documents[term], tokens[term]))], ["term", "documents", "tokens"])

    # At most one row per entry of the vocabulary.
    terms = coded.select("ids").mapInArrow(count, "term long, documents long, tokens long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).toArrow()
    holding = np.zeros(size)
    holding[terms["term"].to_numpy()] = terms["documents"].to_numpy()
    everywhere = max(holding[end_id], 1)  # every document has an end
    mean_length = float(np.sum(terms["tokens"].to_numpy())) / everywhere
    idf = np.log1p((everywhere - holding + 0.5) / (holding + 0.5))
    # A document's least value is that of a term drawn at random by weight,
    # the same one for documents with mostly the same terms.
    draws = (-np.log(np.random.default_rng(5).random((2, size))) / idf).astype(np.float32)
    weights = spark.sparkContext.broadcast((idf, draws))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "ids", 2 * SHARD_TOKENS):
                ids, bounds = unpack_lists(block.column("ids"), kind)
                # Long documents have small values; mixed, they do not end up side by side.
                drawn = [pa.array(mix(np.minimum.reduceat(values[ids], bounds[:-1]).view(np.uint32).astype(np.uint64)).view(np.int64))
                         for values in weights.value[1]]
                yield pa.RecordBatch.from_arrays([*block.columns, *drawn], ["id", "ids", "near", "next"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 33
        for batch in batches:
            for shard in blocks(batch, "ids", np.dtype(kind).itemsize * SHARD_TOKENS):
                ids, bounds = unpack_lists(shard.column("ids"), kind)
                lengths = np.diff(bounds)
                pieces = np.array([*fill_windows(ShardIndex(ids, bounds, weights.value[0], mean_length), lengths, window)])
                document, start, length, sequence, offset = pieces.T
                first = bounds[document] + start
                yield pa.RecordBatch.from_arrays(
                    [shard.column("id").take(pa.array(document)), pa.array(start), pa.array(length),
                     pack_lists(*gather(ids.astype("<u4"), first, first + length)), pa.array(lengths[document]),
                     pa.array(sequence + sequences), pa.array(offset)],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequences += int(sequence[-1]) + 1

    order = ["near", "next", "id"]  # some values of these reach the driver, so no ids of tokens
    return (coded.mapInArrow(place, f"id {id_kind}, ids binary, near long, next long")
            .repartitionByRange(max(1, coded.rdd.getNumPartitions()), *order).sortWithinPartitions(*order, "ids").select("id", "ids")
            .mapInArrow(pack, f"id {id_kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))
