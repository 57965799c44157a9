import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskledger.llm import collocations as module
from riskledger.llm.collocations import collocations, frequent_phrases


def plain(rows, support, top):
    """The same with dictionaries."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            for k in range(5):
                counts[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - max(k, 1) + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, f[()], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def rows():
    rng = np.random.default_rng(4)
    vocabulary = ["The", "risk", "of", "été", "漢字", "leak,", "pump", "valve.", "o'clock", "a", "b\tc", "x  y", "end\n"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    made = [(["en", "fr", None][i % 3], " ".join(rng.choice(vocabulary, rng.integers(0, 60), p=weights / weights.sum()))) for i in range(240)]
    return made + [("en", None), ("en", ""), ("de", "one two " * 5000), ("de", "w" * 50_000), ("xx", "rare words"), ("en", "\x00 \x00 \x00")] + [
        ("de", "the same copy of a text")] * 40


@pytest.mark.parametrize("often", [1, 2, 1000])
def test_equals_plain_computation(spark, monkeypatch, often):
    """Whatever the sample proposes, and if it proposes nothing."""
    monkeypatch.setattr(module, "OFTEN", often)
    made = rows()
    docs = spark.createDataFrame([(*r, 0) for r in made], "lang string, text string, rank int").repartition(3)
    got = collocations(frequent_phrases(docs, support=12), top=50).collect()
    assert sorted(map(tuple, got)) == plain(made, 12, 50)


def test_counts_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(module, "HELD", 100)
    keys = np.random.default_rng(2).zipf(1.3, (50, 40)).astype(np.uint64)
    tally, got, parts = module.Tally(), Counter(), 0
    for batch in [*(b for some in keys for b in tally.add(some)), *tally.rest()]:
        got.update(dict(zip(*(c.to_pylist() for c in batch.columns), strict=True)))
        parts += 1
    assert parts > 1
    assert got == Counter(keys.ravel().view(np.int64).tolist())


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(frequent_phrases(docs)).count() == 0
