import hashlib
from collections import defaultdict

from riskledger.llm import queries

UPPER = {c: c + 32 for c in range(65, 91)}


def check(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, digest string, keep_id long").write.parquet(f"{folder}/documents.parquet")
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(UPPER)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = queries.exact_copies(spark, str(folder)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == want


def test_newest_copy_stays(spark, tmp_path):
    texts = [None, "", "A b", "a B", "a b ", "É", "é", "Éa", "ÉA", "x" * 100_000] + ["hot"] * 500 + ["other", "OTHER"]
    check(spark, tmp_path, [(37 * i % 1009, t, "made up", 5) for i, t in enumerate(texts)])


def test_empty_table(spark, tmp_path):
    check(spark, tmp_path, [])


def test_index_takes_batches(spark, tmp_path):
    from riskledger.llm.digest_index import DigestIndex

    index = DigestIndex(spark, "digests_of_batches", str(tmp_path / "index"), buckets=3)
    batch = spark.createDataFrame([(1, b"a"), (2, b"a"), (3, b"b")], "id long, digest binary")
    for _ in range(2):
        index.add(batch)
    index.add(spark.createDataFrame([(9, b"a"), (8, b"c")], "id long, digest binary"))
    assert sorted((bytes(r.digest), r.keep_id) for r in index.rows().collect()) == [(b"a", 2), (b"b", 3), (b"c", 8)]


def test_index_is_opened_again(spark, tmp_path):
    """A later session has no table of that name, or another number of buckets."""
    from riskledger.llm.digest_index import DigestIndex

    path = str(tmp_path / "index")
    DigestIndex(spark, "first_digests", path, buckets=3).add(spark.createDataFrame([(i, b"%d" % i) for i in range(50)], "id long, digest binary"))
    session = spark.newSession()
    later = DigestIndex(session, "second_digests", path)
    later.add(session.createDataFrame([(i + 100, b"%d" % i) for i in range(60)], "id long, digest binary"))
    assert later.buckets == 3
    assert sorted(r.keep_id for r in later.rows().collect()) == [*range(50), *range(150, 160)]
