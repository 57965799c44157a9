import random
import re

from riskledger.llm.set_join import group_similar

UPPER = {c: c + 32 for c in range(65, 91)}


def plain(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def copies(seed, groups, of_each, length, edits):
    """Texts made up for the test: groups of copies with some words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    line = [word() for _ in range(30)]
    for _ in range(groups):
        base = [word() for _ in range(rng.randrange(1, length))]
        if rng.random() < 0.5:
            base += line
        for _ in range(rng.randrange(1, of_each)):
            text = base[:]
            for _ in range(rng.randrange(edits)):
                text[rng.randrange(len(text))] = word()
            yield " ".join(text)


def check(spark, texts, width, percent):
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = [(i, t, 1, "made up") for i, t in zip(ids, texts)]
    got = group_similar(spark.createDataFrame(rows, "doc_id long, text string, n int, first string"), width, percent).collect()
    assert len(got) == len(rows)
    want = plain(rows, width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({c for _, c in want.values()}) < 0.9 * len(rows)


def test_components_equal_all_pairs(spark):
    odd = [None, "", " \n", "one", "ONE ", "two words", "two  WORDS", "É x y z", "é x y z", "\x1ca b c", "word " * 20_000]
    check(spark, odd + [*copies(2, 40, 25, 150, 5)], 3, 90)
    check(spark, odd + [*copies(3, 30, 15, 60, 4)], 5, 80)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d"), (3, None)]
    got = group_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(((r.doc_id or 0), r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 3)]
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
