import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from riskledger.llm.lexical_packing import ShardIndex, fill_windows, pack_similar

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard(documents):
    bounds = np.cumsum([0, *map(len, documents)])
    return ShardIndex(np.concatenate(documents).astype("<u2"), bounds, np.ones(100), 10.0), np.diff(bounds)


def test_seed_gets_its_neighbours():
    topics = [[10, 11, 12, 13], [20, 21, 22, 23], [30, 31, 32, 33]]
    documents = [topics[i % 3] * 2 for i in range(12)]  # 4 documents of 8 tokens per topic
    pieces = [*fill_windows(*shard(documents), 32)]
    assert len(pieces) == 12
    for sequence in range(3):
        assert len({d % 3 for d, _, _, s, _ in pieces if s == sequence}) == 1


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, 30, rng.integers(1, 40)) for _ in range(50)]
    bounds, idf = np.cumsum([0, *map(len, documents)]), rng.random(100)
    index = ShardIndex(np.concatenate(documents).astype("<u2"), bounds, idf, 20.0)

    def score(query, document):
        return sum(idf[t] * 2.2 * (n := (document == t).sum()) / (n + 1.2 * (0.25 + 0.75 * len(document) / 20)) for t in set(query.tolist()))

    want = sorted(range(1, 50), key=lambda d: -score(documents[0], documents[d]))
    got = index.neighbours(0, np.arange(50) > 0).tolist()
    assert np.allclose([score(documents[0], documents[d]) for d in got], [score(documents[0], documents[d]) for d in want])


def test_used_documents_leave_the_index():
    rng = np.random.default_rng(2)
    documents = [rng.integers(0, 30, 20) for _ in range(80)]
    index, _ = shard(documents)
    size, everything = len(index.document), index.neighbours(0, np.arange(80) > 0)
    unused = np.arange(80) % 4 == 1
    assert index.neighbours(0, unused).tolist() == [d for d in everything.tolist() if unused[d]]
    assert len(index.document) < size / 3


def check(rows, texts, window):
    """Each token in one piece, no gaps in sequences, lengths as promised."""
    tokenizer = Tokenizer.from_file(PATH)
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        of_document[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length > 0
    assert of_document.keys() == texts.keys()
    for i, pieces in of_document.items():
        pieces.sort(key=lambda r: r.start)
        want = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1].tolist()]
        assert {r.doc_tokens for r in pieces} == {len(want)}
    for pieces in of_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] == window or ends[-1] < window and ends[-1].bit_count() == 1


def test_every_token_once(spark):
    texts = {1: None, 2: "", 3: "one word", 4: "long text " * 3000, 5: "é 漢字 <|endoftext|>", 6: " \n "} | {
        i: f"copy of a text about topic {i % 3}" for i in range(7, 60)}
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, start long, ids string")
    check(pack_similar(docs, PATH, 1, 64).collect(), texts, 64)
    check(pack_similar(docs.repartition(5), PATH, 1).collect(), texts, 2048)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    rows = pack_similar(docs, PATH, 1).collect()
    assert sum(r.length for r in rows) == 3 + 3 + 3 + 1
    assert pack_similar(docs.limit(0), PATH, 1).count() == 0
