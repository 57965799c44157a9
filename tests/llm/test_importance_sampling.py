import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from riskledger.llm.crc_features import RunningChecksums
from riskledger.llm.importance_sampling import draw, weigh


def test_checksums_equal_zlib():
    rng = np.random.default_rng(0)
    for n in (0, 1, 63, 64, 65, 500, 300_000):
        data = rng.integers(0, 256, n, dtype=np.uint8)
        ends = np.sort(rng.integers(0, n + 1, (2, 200)), axis=0)
        want = [zlib.crc32(data[a:b].tobytes()) for a, b in ends.T]
        assert RunningChecksums(data).checksum(*ends).tolist() == want


def plain(docs, target, percent, min_words):
    """The same one document at a time."""
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
        return found, [zlib.crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in (docs.values(), target))
    s, t = corpus.total(), wanted.total()
    rows = {}
    for i, text in docs.items():
        found, buckets = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in buckets]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, len(found)]
    able = sorted((i for i in rows if rows[i][4] >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def test_equals_plain_computation(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["The", "a", "RISK", "été", "漢字", "x1", "valve", "0", "pump", "o'clock", "under_score"]
    docs = {i: " ".join(rng.choice(vocabulary, rng.integers(0, 40))) for i in range(300)}
    docs |= {300: None, 301: "", 302: " .,; ", 303: "a" * 100_000, 304: "word " * 20_000, 305: "end\n", 306: "\x00x\x7fy z"}
    target = ["the valve under a pump", None, "RISK valve", ""]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, score int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw(weigh(frame, wanted), percent=25, min_words=20)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == plain(docs, target, 25, 20)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = draw(weigh(docs, docs.limit(0)), percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 2)]
    assert draw(weigh(docs.limit(0), docs), percent=50).count() == 0
