"""Byte-pair encoding and decoding in independent fragments.

A merge can only join two neighbouring bytes if some vocabulary token holds
that pair. Where a pair occurs inside no token, every encoding has a token
boundary, so the text can be cut there, the fragments encoded on their own
and the ids concatenated. Most fragments are words that come again and again;
each worker keeps the ids of those it has met. New ones of plain Latin script
are encoded many at a time by a merge table that gives the tokeniser's own
ids; anything else goes to the tokeniser itself.

Cuts are made before white space only: there the split pattern of byte-level
tokenisers has a boundary too, whatever stands around it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskledger.llm.texts import BLANK, blocks, flat, running_hash, span_hash
from riskledger.llm.workers import ship_package

#: Known fragments per worker; the table starts anew when it is full.
KNOWN_FRAGMENTS = 1_000_000
#: Longer fragments are rare and not worth keeping.
LONGEST_KNOWN = 64

#: Characters that need no normalising and that every Unicode version sorts
#: alike. Without "<" no special token can be among them.
PLAIN = re.findall("[!-;=-~À-ÖØ-öø-ÿ]", "".join(map(chr, range(256))))
#: Their bytes in UTF-8, which make up no other character.
PLAIN_BYTE = np.zeros(256, bool)
PLAIN_BYTE[[*"".join(PLAIN).encode()]] = True
#: The split pattern of byte-level tokenisers of this kind.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ENCODERS: dict[str, FragmentEncoder] = {}


def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokeniser."""
    spec, byte = json.loads(tokenizer_json), byte_characters()
    table = {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items()
             if all(c in byte for c in token)}
    table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def forced_boundaries(tokens: Iterable[bytes]) -> np.ndarray:
    """256 x 256 table: true where a pair of bytes is inside no token."""
    forced = np.ones((256, 256), bool)
    for token in tokens:
        raw = np.frombuffer(token, np.uint8)
        forced[raw[:-1], raw[1:]] = False
    return forced


class MergeTable:
    """The merges of a byte-level BPE vocabulary. ``end`` stands for the mark
    of a word's end, where the vocabulary has one."""

    def __init__(self, tokenizer_json: str, pattern: str, end: bytes = b""):
        import tiktoken

        model, byte = json.loads(tokenizer_json)["model"], byte_characters()
        mark = model["end_of_word_suffix"] or ""
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        tokens: dict[bytes, str] = {}
        for token in [*byte, *(c + mark for c in byte if mark), *merges]:
            core = token.removesuffix(mark)
            tokens.setdefault(bytes(byte[c] for c in core) + (end if core != token else b""), token)
        self.ids = np.array([model["vocab"][token] for token in tokens.values()], np.uint32)
        self.lengths = np.array([*map(len, tokens)])
        self.table = tiktoken.Encoding("merges", pat_str=pattern, special_tokens={},
                                       mergeable_ranks={raw: rank for rank, raw in enumerate(tokens)})

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text and where each of them ends in its bytes."""
        found = self.table.encode_to_numpy(text, disallowed_special=())
        return self.ids[found], np.cumsum(self.lengths[found])


class FragmentEncoder:
    """Encodes texts by fragments, with the ids as little-endian numbers of
    ``dtype``. ``split`` finds the fragments of a block of texts.

    Fragments are told apart by 64-bit hashes; the ids of those met so far lie
    one after the other in one array."""

    def __init__(self, tokenizer_json: str, dtype: str = "<u4"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(dtype)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.row = np.zeros(0, np.int64)  # of each known fragment in ``place``
        self.place = np.zeros((0, 2), np.int64)  # start and end of a fragment's ids
        self.ids = np.zeros(0, self.dtype)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :func:`riskledger.llm.texts.words`."""
        raise NotImplementedError

    def plain(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which of the fragments that lie one after the other in ``data``
        :meth:`encode_plain` can encode."""
        return np.logical_and.reduceat(PLAIN_BYTE[data], starts)

    def encode_plain(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def encode_new(self, fragments: list[bytes]) -> np.ndarray:
        """Append the ids of each fragment and return their places."""
        places, found, size = np.zeros((len(fragments), 2), np.int64), [self.ids], len(self.ids)
        starts = np.cumsum([0, *map(len, fragments)])[:-1]
        fits = self.plain(np.frombuffer(b"".join(fragments), np.uint8), starts)
        for rows, encode in ((np.flatnonzero(fits), self.encode_plain), (np.flatnonzero(~fits), self.encode_any)):
            for at in range(0, len(rows), 20_000):
                some = rows[at:at + 20_000]
                ids, ends = encode([fragments[i] for i in some.tolist()])
                places[some] = size + np.stack([np.append(0, ends[:-1]), ends], axis=1)
                found.append(ids.astype(self.dtype))
                size += len(ids)
        self.ids = np.concatenate(found)
        return places

    def encode_any(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([f.decode() for f in fragments], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], self.dtype), np.cumsum([*map(len, found)])

    def encode_block(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text begin (with one
        entry more than texts)."""
        if len(self.known) > KNOWN_FRAGMENTS:
            self.forget()
        data, offsets = flat(column)
        starts, ends, first = self.split(data, offsets)
        raw = data.tobytes()
        keys = span_hash(running_hash(data), starts, ends)
        place = np.zeros((len(starts), 2), np.int64)
        short = np.flatnonzero(ends - starts <= LONGEST_KNOWN)
        unique, which = np.unique(keys[short], return_inverse=True)
        at = np.searchsorted(self.known, unique)
        new = np.flatnonzero((np.append(self.known, np.uint64(0))[at] != unique) | (at == len(self.known)))
        if len(new):
            some = np.empty(len(unique), np.int64)
            some[which] = short  # of each distinct fragment one occurrence
            some = some[new]
            self.known = np.insert(self.known, at[new], unique[new])
            self.row = np.insert(self.row, at[new], len(self.place) + np.arange(len(new)))
            self.place = np.concatenate([self.place, self.encode_new(
                [raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)])])
        place[short] = self.place[self.row[np.searchsorted(self.known, unique)][which]]
        kept = len(self.ids)
        long = np.flatnonzero(ends - starts > LONGEST_KNOWN)
        if len(long):
            place[long] = self.encode_new([raw[a:b] for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)])
        ids, ends = gather(self.ids, place[:, 0], place[:, 1])
        self.ids = self.ids[:kept]
        return ids, ends[first]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        ids, bounds = self.encode_block(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        raw, size = ids.tobytes(), self.dtype.itemsize
        return [raw[size * a:size * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def positions(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions inside slices one after the other, and where those of
    each slice begin (with one entry more than slices)."""
    before = np.concatenate([[0], np.cumsum(ends - starts)])
    return np.repeat(starts - before[:-1], ends - starts) + np.arange(before[-1]), before


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of an array, as :func:`positions` has them."""
    at, before = positions(starts, ends)
    return values[at], before


class BoundaryEncoder(FragmentEncoder):
    """Cuts before white space where the vocabulary forces a boundary."""

    def __init__(self, tokenizer_json: str, dtype: str = "<u4"):
        super().__init__(tokenizer_json, dtype)
        table = token_bytes(tokenizer_json)
        self.forced = forced_boundaries(table) & BLANK[None, :] & ~BLANK[:, None]
        self.merges = MergeTable(tokenizer_json, BYTE_LEVEL)
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.ends = np.cumsum([*map(len, table)])

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begins = np.zeros(len(data) + 1, bool)
        blank = np.flatnonzero(BLANK[data[1:]])
        begins[blank + 1] = self.forced[data[blank], data[blank + 1]]
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])
        return starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, offsets)

    def plain(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One blank, then no other: such fragments have a boundary between
        them in any order."""
        fits = PLAIN_BYTE[data]
        fits[starts] = (data[starts] == ord(" ")) | (data[starts] == ord("\n"))
        return np.logical_and.reduceat(fits, starts) & (np.diff(starts, append=len(data)) > 1)

    def encode_plain(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = self.merges.encode(b"".join(fragments).decode())
        return ids, np.searchsorted(ends, np.cumsum([*map(len, fragments)])) + 1

    def decode(self, ids: bytes) -> str:
        which = np.frombuffer(ids, self.dtype).astype(np.int64)
        ends = self.ends[which]
        return gather(self.bytes, np.append(0, self.ends)[which], ends)[0].tobytes().decode("utf-8", "replace")


def worker_encoder(kind: type[FragmentEncoder], tokenizer_json: str, **options) -> FragmentEncoder:
    """This worker's encoder, kept from task to task."""
    key = f"{kind.__name__} {sorted(options.items())} {hash(tokenizer_json)}"
    if key not in _ENCODERS:
        _ENCODERS[key] = kind(tokenizer_json, **options)
    return _ENCODERS[key]


def encode_decode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id, ids, decoded`` per row: the token ids as little-endian unsigned
    32-bit integers, and the text decoded from them.

    A null or empty text has no ids and decodes to an empty text. Repeated
    rows and ids give as many rows; further columns are ignored. Special
    tokens written out in a text get their own ids. A step without shuffle.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())  # one vocabulary, a few MB whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(BoundaryEncoder, shared.value)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids = encoder.encode(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    ["id", "ids", "decoded"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, ids binary, decoded string")
            .withColumnRenamed("id", id_column))
