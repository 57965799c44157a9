"""Token ids in word-aligned packed files.

Ids are packed Simple-8b style: the top four bits of every 64-bit word select
how many values share the other sixty. Each block of ids starts with a new
word and has its word offset in an index, so that whole files decode with a
few array operations and single blocks can be read alone. A value too wide
for sixty bits goes to a list of exceptions, and its word holds its place
there.

A file holds segments one after the other, each with the number of its file,
the ids and lengths of its documents, the block index, the words and the
exceptions.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.llm.bpe import FragmentEncoder, MergeTable, worker_encoder
from riskledger.llm.texts import blocks, words
from riskledger.llm.workers import ship_package
from riskledger.session import checkpoint_root

BLOCK = 128
#: Values per word by selector; each has 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
ESCAPE = 15
MAGIC = int.from_bytes(b"packids1", "little")
#: Ids that one segment holds before a new one begins.
SEGMENT_IDS = 4_000_000


def bit_widths(values: np.ndarray) -> np.ndarray:
    widths = np.zeros(len(values), np.uint8)
    rest = values.copy()
    for step in (32, 16, 8, 4, 2, 1):
        large = rest >= np.uint64(1 << step)
        widths[large] += step
        rest[large] >>= np.uint64(step)
    return widths + (rest > 0)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, offsets, exceptions)`` of unsigned 64-bit values; block b has
    the words from ``offsets[b]`` to ``offsets[b + 1]``."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint64)
    n_blocks = -(-n // BLOCK)
    # Every block is followed by zeros, which fit any width.
    room = BLOCK + int(COUNTS[-1])
    padded = np.zeros((n_blocks, room), np.uint64)
    padded[:, :BLOCK] = np.pad(values, (0, n_blocks * BLOCK - n)).reshape(n_blocks, BLOCK)
    padded = padded.ravel()
    widths = bit_widths(padded)
    widest = {1: widths}  # over the next 1, 2, 4, ... values
    for k in (1, 2, 4, 8, 16):
        widest[2 * k] = np.maximum(widest[k], np.append(widest[k][k:], np.zeros(k, np.uint8)))
    ends = np.minimum(np.arange(1, n_blocks + 1) * BLOCK, n) - np.arange(n_blocks) * BLOCK + np.arange(n_blocks) * room
    at, block, found = np.arange(n_blocks) * room, np.arange(n_blocks), []
    while len(at):
        selector = np.zeros(len(at), np.int64)
        fits = np.arange(len(at))
        for s in range(1, len(COUNTS)):
            count = int(COUNTS[s])
            k = 1 << (count.bit_length() - 1)
            here = at[fits]
            fits = fits[np.maximum(widest[k][here], widest[k][here + count - k]) <= WIDTHS[s]]
            if not len(fits):
                break
            selector[fits] = s
        selector[widths[at] > 60] = ESCAPE
        found.append((block, at, selector))
        at = at + np.where(selector == ESCAPE, 1, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
        more = at < ends[block]
        at, block = at[more], block[more]
    block, at, selector = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(at)
    block, at, selector = block[order], at[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector[selector != ESCAPE]):
        rows = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            words[rows] |= padded[at[rows] + k] << np.uint64(k * WIDTHS[s])
    wide = np.flatnonzero(selector == ESCAPE)
    words[wide] |= np.arange(len(wide), dtype=np.uint64)
    return words, np.searchsorted(block, np.arange(n_blocks + 1)), padded[at[wide]]


def unpack(words: np.ndarray, offsets: np.ndarray, exceptions: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` was given."""
    out = np.zeros(n, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.where(selector == ESCAPE, 1, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = block * BLOCK + before - before[offsets[:-1]][block] if len(words) else before
    end = np.minimum((block + 1) * BLOCK, n)
    for s in np.unique(selector[selector != ESCAPE]):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = rows[start[rows] + k < end[rows]]
            out[start[inside] + k] = (words[inside] >> np.uint64(k * WIDTHS[s])) & mask
    wide = selector == ESCAPE
    out[start[wide]] = exceptions[(words[wide] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out


def write_segment(file: int, ids: list[int], values: list[np.ndarray]) -> bytes:
    stream = np.concatenate(values).astype(np.uint64)
    words, offsets, exceptions = pack(stream)
    head = np.array([MAGIC, file, len(ids), len(stream), len(words), len(exceptions)], np.int64)
    return b"".join(x.tobytes() for x in (
        head, np.array(ids, np.int64), np.array([len(v) for v in values], np.int64), offsets.astype(np.int64),
        words, exceptions))


def read_segments(content: memoryview) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(file, document ids, lengths, values)`` of each segment of a file.
    One line feed follows every segment."""
    at = 0

    def take(n: int, kind: type) -> np.ndarray:
        nonlocal at
        at += 8 * n
        return np.frombuffer(content[at - 8 * n:at], kind)

    while at < len(content):
        magic, file, n_docs, n, n_words, n_wide = take(6, np.int64).tolist()
        if magic != MAGIC:
            raise ValueError("not a file of packed ids")
        ids, lengths, offsets = take(n_docs, np.int64), take(n_docs, np.int64), take(-(-n // BLOCK) + 1, np.int64)
        words, exceptions = take(n_words, np.uint64), take(n_wide, np.uint64)
        yield file, ids, lengths, unpack(words, offsets, exceptions, n)
        at += 1


class WordEncoder(FragmentEncoder):
    """For lower-case vocabularies that drop white space and mark the ends of
    words: what stands between white space is encoded one by one."""

    #: Parts of a fragment that get an end mark each; a line feed stands
    #: between fragments.
    parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+|\n")

    def __init__(self, tokenizer_json: str, dtype: str = "<u4"):
        super().__init__(tokenizer_json, dtype)
        self.merges = MergeTable(tokenizer_json, "[^\x01]+\x01", end=b"\x01")

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return words(data, offsets)

    def encode_plain(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = self.parts.findall(b"\n".join(fragments).decode().lower())
        ids, _ = self.merges.encode("\x01".join([*parts, "\n", ""]))
        inside = ids != ids[-1]
        return ids[inside], np.cumsum(inside)[~inside]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending
    order of the integer document id, in about as many files as the input has
    partitions.

    A null or empty text has the end id alone. Documents of equal id follow
    each other, ordered by their ids; rows without an id are refused.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())  # one vocabulary, a few MB whatever the corpus
    rows = docs.select(F.coalesce(docs[id_column].cast("long"), F.raise_error(F.lit("a document has no id"))).alias("id"),
                       docs[text_column].cast("string").alias("text"))
    parts = max(1, docs.rdd.getNumPartitions())
    # One number per file reaches the driver.
    bounds = docs.select(F.percentile_approx(docs[id_column].cast("long"), [k / parts for k in range(1, parts)] or [0.5],
                                             100 * parts)).first()[0]
    bounds = sorted(set(bounds or []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(WordEncoder, shared.value)
        end = np.array([end_id], "<u4").tobytes()
        narrow = encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        for batch in batches:
            for block in blocks(batch, "text"):
                ids = [x + end for x in encoder.encode(block.column("text"))]
                if narrow:  # half as much to shuffle
                    ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids]
                file = [bisect.bisect_left(bounds, i) for i in block.column("id").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file, pa.int32()), block.column("id"), pa.array([narrow] * len(ids)), pa.array(ids, pa.binary())],
                    ["file", "id", "narrow", "ids"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def put() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_segment(file, ids, values)], pa.binary())], ["content"])

        file, ids, values, size = 0, [], [], 0
        for batch in batches:
            for file, i, narrow, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(i)
                values.append(np.frombuffer(raw, "<u2" if narrow else "<u4"))
                size += len(values[-1])
                if size >= SEGMENT_IDS:
                    yield put()
                    ids, values, size = [], [], 0
        if ids:
            yield put()

    (rows.mapInArrow(encode, "file int, id long, narrow boolean, ids binary")
     .repartitionById(len(bounds) + 1, "file").sortWithinPartitions("id", "ids")
     .mapInArrow(segments, "content binary")
     # The text writer puts the bytes of a value and a line feed to the file.
     .select(F.col("content").cast("string")).write.text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, id, start, ids`` per document: ``start`` counts the ids before
    it in its file and segment order, ``ids`` are little-endian unsigned
    32-bit integers."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                before = 0
                for file, ids, lengths, values in read_segments(memoryview(content.as_buffer())):
                    ends = np.cumsum(lengths)
                    raw = values.astype("<u4").tobytes()
                    for at in range(0, len(ids), 2000):
                        some = slice(at, at + 2000)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(ids[some]), file, np.int32)), pa.array(ids[some]),
                             pa.array(before + (ends - lengths)[some]),
                             pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends[some].tolist(), lengths[some].tolist(), strict=True)],
                                      pa.binary())], ["file", "id", "start", "ids"])
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, "file int, id long, start long, ids binary")


def count_from_first_file(rows: DataFrame) -> DataFrame:
    """Turn ``start`` within a file into the count over all files before.
    ``rows`` has ``file, start, n_tokens``; it is written once, since the
    totals per file are needed before any row is ready."""
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = totals.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    return rows.join(before, "file").withColumn("start", F.col("start") + F.col("before")).drop("before")
