"""Finds benchmark items in a corpus, also with other numbers, names or units.

Words are reduced to a template: numbers, runs of capitalised words and units
of measure become typed placeholders. Windows of a few template words are
compared by hash. Windows that meet one after the other make a run, and runs
that follow each other in both texts make a passage, so words may be missing,
added or changed in between. The values behind the placeholders must fit:
within one passage, each value of the item stands for the same value of the
document throughout, and the other way round. Then the passage is the item,
copied or asked anew with other parameters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.bit_filter import bits_of, passing
from riskledger.llm.texts import DIGIT, LETTER, blocks, flat, running_hash, running_sum, shingles, span_hash, words
from riskledger.llm.workers import ship_package

#: Units of measure, currency and time that may follow a number.
UNITS = """mm cm m km inch inches ft feet yard yards mile miles mg g kg t ton tons lb lbs pound pounds ounce ounces
ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks
month months year years euro euros eur dollar dollars usd cent cents percent degrees watts volts""".split()
#: Numbers of windows start here if names are plain words in them, and if they
#: are whole texts.
PLAIN_NAMES, WHOLE = 1 << 40, 2 << 40
#: Plain words that a text shorter than a window needs to be found with other
#: numbers.
SHORT_LEAST = 3
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def folded(column: pa.Array) -> pa.Array:
    """Texts with equal letters in capitals and in lower case; each word stays
    one word."""
    try:
        lower = pc.utf8_lower(column)
    except pa.ArrowInvalid:  # bytes that are not UTF-8
        texts = column.cast(pa.large_binary()).to_pylist()
        lower = pa.array([t if t is None else t.decode("utf-8", "replace").lower() for t in texts], pa.large_string())
    for letter, other in (("ß", "ss"), ("ς", "σ")):
        lower = pc.replace_substring(lower, letter, other)
    return lower


def word_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of all words, with numbers kept whole, as by :func:`words`."""
    digit = DIGIT[data]
    inner = LETTER[data] | digit
    if len(data) > 2:  # the point or comma within a number
        inner[1:-1] |= ((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) & digit[:-2] & digit[2:]
    return words(data, offsets, inner)


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(template, value, first)`` by word: the placeholder or word hash, the
    hash of the word itself in either letter case, and the number of each
    text's first word."""
    written, offsets = flat(column)
    begins = word_marks(written, offsets)[0]
    data, offsets = flat(folded(column))
    starts, ends, first = word_marks(data, offsets)
    value = span_hash(running_hash(data), starts, ends)
    letters = np.concatenate([[0], np.cumsum(LETTER[data])])
    number = letters[ends] == letters[starts]
    unit_data, unit_offsets = flat(pa.array(UNITS))
    units = span_hash(running_hash(unit_data), unit_offsets[:-1], unit_offsets[1:])
    unit = np.isin(value, units)
    unit[1:] &= number[:-1]
    unit[:1] = False
    capital = written[begins] != data[starts]
    wide = np.flatnonzero(~capital & (data[starts] >= 0x80) & (ends - starts > 1))  # a letter of several bytes
    capital[wide] = written[begins[wide] + 1] != data[starts[wide] + 1]
    return np.select([number, unit, capital], [NUMBER, UNIT, NAME], value), value, first


def joined(template: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(template, value, start)`` with each run of names as one name; its
    value ends in its number of words, and ``start`` is its first word (one
    entry more than there are values)."""
    name = template == NAME
    goes_on = np.zeros(len(name), bool)
    goes_on[1:] = name[1:] & name[:-1]
    goes_on[first[:-1][np.diff(first) > 0]] = False
    start = np.flatnonzero(~goes_on)
    bounds = np.append(start, len(name))
    length = np.minimum(np.diff(bounds), 15).astype(np.uint64)
    place = (np.arange(len(name)) - np.repeat(start, np.diff(bounds))).astype(np.uint64)
    whole = np.add.reduceat(value * (place * np.uint64(2) + np.uint64(1)), start) if len(start) else value
    return template[start], whole & ~np.uint64(255) | length, bounds


def windows(column: pa.Array, width: int, least: int, known: np.ndarray | None = None,
            lengths: tuple[int, ...] = ()) -> dict[str, np.ndarray]:
    """All windows of ``width`` template words with at least ``least`` plain
    words: their ``text``, number ``pos`` among the template words, first word
    ``at`` and the word ``end`` after the last, ``hash``, and the values
    behind their placeholders in ``slots``, with 0 for plain words.

    There are two sets of them: one with names as placeholders, one with names
    as plain words, which finds copies to the word and in any letter case.

    A text with words but no window is one window as a whole; if it is shorter
    than a window, its numbers and units are placeholders. With the bit map
    ``known``, only windows that pass it are given, and the first place of each
    stretch of as many words as ``lengths`` has, in place of whole texts.
    """
    template, value, first = templates(column)
    plain_names = np.where(template == NAME, value, template), value & ~np.uint64(255) | np.uint64(1), np.arange(len(value) + 1)
    sets = [joined(template, value, first), plain_names]
    sums, size = running_sum(value), np.diff(first)
    found = []
    for k, (template, value, start) in enumerate(sets):
        hashes = shingles(template, width) + np.uint64(k)
        n = len(hashes)
        plain = np.concatenate([[0], np.cumsum(template > UNIT)])
        text = np.searchsorted(first, start[:-1], "right") - 1
        good = np.flatnonzero((text[:n] == text[width - 1:]) & (plain[width:][:n] - plain[:n] >= least)) if n else np.zeros(0, int)
        text = text[good]
        slots = np.where(template > UNIT, np.uint64(0), value)
        # Numbered from the first window of the text, so that repeated rows are
        # equal, and far from the other set.
        pos = good - good[np.searchsorted(text, text)] + k * PLAIN_NAMES
        if known is not None:
            some = np.flatnonzero(passing(known, hashes[good]))
            text, good, pos = text[some], good[some], pos[some]
        own = first[text]
        found.append({"text": text, "pos": pos, "at": start[good] - own, "end": start[good + width] - own, "hash": hashes[good],
                      "slots": slots[good[:, None] + np.arange(width)]})

    # From here on, names are plain words.
    kinds = running_sum(template)

    def whole(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Add the words ``start`` to ``end`` as one window each."""
        short = (end - start <= width) & (plain[end] - plain[start] >= SHORT_LEAST)
        exact = span_hash(sums, start, end)
        hashes = np.where(short, span_hash(kinds, start, end) + np.uint64(2), exact)
        if known is not None:
            some = np.flatnonzero(passing(known, hashes))
            # The first place of equal words is enough.
            some = some[np.unique(np.stack([text[some].astype(np.uint64), exact[some]]), axis=1, return_index=True)[1]]
            text, start, end, short, hashes = (x[some] for x in (text, start, end, short, hashes))
        at = start[:, None] + np.arange(width)
        inside = short[:, None] & (at < end[:, None])
        values = np.append(slots, np.uint64(0))[np.where(inside, at, len(slots))]
        found.append({"text": text, "pos": WHOLE + start - first[text], "at": start - first[text], "end": end - first[text],
                      "hash": hashes, "slots": values})

    if known is None:
        bare = np.setdiff1d(np.flatnonzero(size), np.concatenate([f["text"] for f in found]))
        whole(bare, first[bare], first[bare + 1])
    for length in lengths:
        start = np.arange(max(len(value) - length + 1, 0))
        start = start[start + length <= np.repeat(first[1:], size)[:len(start)]]
        whole(np.searchsorted(first, start, "right") - 1, start, start + length)
    return {c: np.concatenate([f[c] for f in found]) for c in found[0]}


def words_covered(found: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """Number of words of each text that lie in any of its windows."""
    order = np.lexsort((found["at"], found["text"]))
    text, at, end = (found[c][order] for c in ("text", "at", "end"))
    reach = np.maximum.accumulate(end + text * (1 << 40)) - text * (1 << 40)  # within each text
    before = np.where(np.append(-1, text[:-1]) == text, np.append(0, reach[:-1]), 0) if len(text) else reach
    return np.bincount(text, np.maximum(end - np.maximum(at, before), 0), n_texts).astype(np.int64)


@dataclass
class Passage:
    """Words ``at`` to ``end`` of a document, which hold ``covered`` words of
    an item up to its word ``item_end``; ``longest`` are in one run. ``exact``
    tells that all words are the item's own, ``slots`` which values stand for
    which."""

    at: int
    end: int
    item_at: int
    item_end: int
    covered: int
    longest: int
    exact: bool
    slots: frozenset[tuple[int, int]]


def fit(slots: frozenset[tuple[int, int]]) -> bool:
    """Whether each value has one partner. Names of one and of more words are
    told apart, as a full name may stand for a first name elsewhere."""
    return len({(a, b & 15) for a, b in slots}) == len(slots) == len({(a & 15, b) for a, b in slots})


def runs(m: dict[str, np.ndarray], width: int, run: int) -> list[Passage]:
    """Runs of meeting windows, in the order of the document. Of a run whose
    values do not fit, only verbatim parts of ``run`` words are left."""
    shift = m["pos"] - m["item_pos"]
    order = np.lexsort((m["pos"], shift))
    m, shift = {c: x[order] for c, x in m.items()}, shift[order]
    found = []

    def cut(rows: np.ndarray) -> list[np.ndarray]:
        apart = (np.diff(shift[rows]) != 0) | (np.diff(m["pos"][rows]) > width)
        return np.split(rows, np.flatnonzero(apart) + 1) if len(rows) else []

    def add(rows: np.ndarray, least: int) -> bool:
        at, item_at = int(m["at"][rows[0]]), int(m["item_at"][rows[0]])
        end, item_end = int(m["end"][rows[-1]]), int(m["item_end"][rows[-1]])
        slots = frozenset(zip(m["item_slots"][rows].ravel().tolist(), m["slots"][rows].ravel().tolist(), strict=True))
        if not fit(slots):
            return False
        if item_end - item_at >= least:
            n = item_end - item_at
            found.append(Passage(at, end, item_at, item_end, n, n, all(a == b for a, b in slots), slots))
        return True

    same = (m["slots"] == m["item_slots"]).all(1)
    for rows in cut(np.arange(len(order))):
        if not add(rows, 0):
            for part in cut(rows[same[rows]]):
                add(part, run)
    return sorted(found, key=lambda p: (p.at, p.item_at))


def best_passage(m: dict[str, np.ndarray], width: int, run: int, gap: int, needed: float) -> Passage | None:
    """The passage that covers most of the item, then the first, among those
    with ``needed`` words of it or ``run`` in one run. Its runs follow each
    other in both texts, with up to ``gap`` words of the document between."""
    chains: list[Passage] = []
    parts = runs(m, width, run)
    ends, reach = np.zeros(len(parts), np.int64), max((p.end - p.at for p in parts), default=0)
    starts = np.array([p.at for p in parts])
    item_ends, covered = np.zeros_like(ends), np.zeros_like(ends)
    for i, p in enumerate(parts):
        low = int(np.searchsorted(starts[:i], p.at - gap - reach))
        end, item_end = ends[low:i], item_ends[low:i]
        twice = np.maximum(np.maximum(end - p.at, 0) - np.maximum(item_end - p.item_at, 0), 0)
        total = covered[low:i] + p.item_end - np.maximum(item_end, p.item_at) - twice
        can = (end < p.end) & (item_end < p.item_end) & (p.at - end <= gap) & (total > np.maximum(p.covered, covered[low:i]))
        best = p
        for j in low + np.flatnonzero(can)[np.argsort(-total[can], kind="stable")]:
            c = chains[j]
            slots = c.slots | p.slots
            if c.item_at <= p.item_at and fit(slots):
                close = p.at <= c.end and p.at - p.item_at == c.end - c.item_end
                best = Passage(c.at, p.end, c.item_at, p.item_end, int(total[j - low]), max(c.longest, p.longest),
                               c.exact and p.exact and close, slots)
                break
        chains.append(best)
        ends[i], item_ends[i], covered[i] = best.end, best.item_end, best.covered
    good = [c for c in chains if c.covered >= needed or c.longest >= run]
    return max(good, key=lambda c: (c.covered, c.exact, -c.at), default=None)


def find_items(docs: DataFrame, benchmark: DataFrame, width: int = 8, least: int = 4, share: float = 0.5, run: int = 24,
               gap: int = 32, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``doc_id, item_id, at_word, n_words, share, exact`` for each item found
    in a document.

    An item is found where one passage has at least ``share`` of its words, or
    ``run`` of them without a break, in windows of ``width`` words with fitting
    values. Up to ``gap`` other words may stand between two parts of a passage,
    and any part of the item may be missing. ``exact`` tells that all words are
    the item's own, in any letter case. An item found several times in a document is given once,
    where it is most complete, then first. Windows need ``least`` words that
    are not placeholders. Items without a window, being short or mostly
    numbers, are found where a document has all their words in a row, be it a
    single word; those of fewer than ``width`` words, three of them plain, also
    with other numbers and units. Null and empty texts are never found. Repeated rows of a document or an item count as one. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    places = ["pos", "at", "end", "total", "hash"]

    def cut(rows: DataFrame, key: str, known: Broadcast | None = None, lengths: tuple[int, ...] = ()) -> DataFrame:
        def run_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch, "text", 1_000_000):
                    found = windows(block.column("text"), width, least, known and known.value, lengths)
                    found["total"] = words_covered(found, block.num_rows)[found["text"]]
                    n = len(found["text"])
                    slots = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width),
                                                     pa.array(found["slots"].ravel().view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [block.column("id").take(pa.array(found["text"])), *(pa.array(found[c].view(np.int64)) for c in places), slots],
                        ["id", *places, "slots"])

        rows = rows.select(rows[key].alias("id"), rows[text_column].cast("string").alias("text"))
        return rows.mapInArrow(run_cut, f"id {rows.schema['id'].dataType.simpleString()}, {' long, '.join(places)} long, slots array<long>")

    items = cut(benchmark, item_column).distinct().toDF("item", "item_pos", "item_at", "item_end", "total", "hash", "item_slots")
    known = spark.sparkContext.broadcast(bits_of(items, F.col("hash")))
    lengths = tuple(r["item_end"] for r in items.filter(F.col("item_pos") == WHOLE).select("item_end").distinct().collect())
    met = cut(docs, id_column, known, lengths).drop("total").join(items, "hash")
    # Bounded by the lengths of one document and one item.
    columns = ["pos", "at", "end", "item_pos", "item_at", "item_end", "slots", "item_slots"]
    groups = met.groupBy("id", "item").agg(F.max("total").alias("total"), F.collect_set(F.struct(*columns)).alias("met"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, totals = batch.column("met"), batch.column("total").to_numpy()
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            flat_met = dict(zip(columns, lists.flatten().flatten(), strict=True))
            m = {c: x.flatten().to_numpy().reshape(-1, width) if "slots" in c else x.to_numpy() for c, x in flat_met.items()}
            found = [best_passage({c: x[a:b] for c, x in m.items()}, width, run, gap, share * total)
                     for a, b, total in zip(bounds[:-1], bounds[1:], totals, strict=True)]
            good = pa.array([i for i, p in enumerate(found) if p], pa.int64())
            rows = [(p.at, p.end - p.at, min(p.covered / total, 1.0), p.exact) for p, total in zip(found, totals, strict=True) if p]
            values = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(good), batch.column("item").take(good),
                 *(pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()), strict=True))],
                [id_column, item_column, "at_word", "n_words", "share", "exact"])

    types = [groups.schema[c].dataType.simpleString() for c in ("id", "item")]
    return groups.mapInArrow(choose, f"`{id_column}` {types[0]}, `{item_column}` {types[1]}, at_word long, n_words long, share double, exact boolean")
