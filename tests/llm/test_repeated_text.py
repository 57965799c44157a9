import hashlib
import random

import numpy as np

from riskledger.llm import queries
from riskledger.llm.repeated_text import SeenPieces, Shard, drop_repeated_text, joined, merge


def plain(rows, length):
    seen = set()
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            part = raw[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        yield i, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def test_equals_brute_force(spark, tmp_path):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choices("abé dnü\n漢", k=n))
    passages = [some(n) for n in (60, 90, 99, 100, 101, 130, 400, 2000)]
    texts = [None, "", "short", "x" * 3000, "xy" * 700, some(99), "\0" * 250, some(80) + "x" * 140]
    for _ in range(120):
        text = "".join(rng.choice([some(rng.randrange(150)), rng.choice(passages)]) for _ in range(rng.randrange(6)))
        texts += [text, text] if rng.random() < 0.2 else [text]
    near = some(1500)
    texts += [near[:k] + some(3) + near[k + 3:] for k in range(0, 1500, 50)]
    rows = [(37 * i % 1009 - 50, t, 1, "made up") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n long, landmark string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.repeated_text(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 100))


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=300))
    rows = [(4, text), (4, text), (None, text), (5, text)]
    got = drop_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 300), (4, 300), (4, 300), (5, 0)]
    assert drop_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merge_relies_on_sorted_shards():
    rng = random.Random(2)
    texts = [bytes(rng.choices(b"ab", k=60)) for _ in range(8)]
    shards = [Shard(texts[:4]), Shard(texts[4:])]
    joined = b"".join(t + b"\n" for t in texts)

    def groups():
        suffix, group = merge(shards, 7)
        return [sorted(suffix[group == g].tolist()) for g in np.unique(group)]

    want = {}
    for at in range(len(joined) - 7):
        if b"\n" not in joined[at:at + 7]:
            want.setdefault(joined[at:at + 7], []).append(at)
    want = [places for _, places in sorted(want.items()) if len(places) > 1]
    assert groups() == want
    mixed = np.random.default_rng(2).permutation(len(shards[1].order))
    shards[1].order, shards[1].before = shards[1].order[mixed], shards[1].before[mixed]
    assert groups() != want


def test_merge_refines_by_several_bytes_at_once(monkeypatch):
    shared = bytes(random.Random(3).choices(range(256), k=150))
    shards = [Shard([b"a" + shared]), Shard([shared + b"b"])]
    passes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *a, **b: passes.append(a) or argsort(*a, **b))
    suffix, group = merge(shards, 100)
    assert len(suffix) == 2 * 51 and (np.bincount(group)[np.unique(group)] == 2).all()
    assert len(passes) < 20


def test_only_later_pieces_are_settled():
    seen = SeenPieces(4)
    add = lambda *rows: seen.add(*(np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.uint64, np.int64, np.int64)))).tolist()
    assert add((7, 1, 5, 30), (7, 1, 5, 90), (7, 2, 6, 0)) == [False, True, False]
    assert add((7, 1, 5, 30), (7, 1, 4, 99), (8, 1, 9, 0)) == [False, False, False]  # itself, an earlier one, another landmark
    assert add((7, 2, 6, 1), (7, 6, 9, 0), (7, 3, -1, 0)) == [True, False, False]


def test_touching_spans_are_one_run():
    spans = np.array([[0, 0, 100], [0, 20, 50], [0, 100, 130], [0, 131, 140], [2, 5, 9]])
    assert np.stack(joined(*spans.T), axis=1).tolist() == [[0, 0, 130], [0, 131, 140], [2, 5, 9]]
