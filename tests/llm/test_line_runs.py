import hashlib
import random
from collections import defaultdict

from riskledger.llm import queries
from riskledger.llm.line_runs import drop_known_lines

UPPER = {c: c + 32 for c in range(65, 91)}


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(UPPER)


def plain(rows):
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        yield i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_lines_of_earlier_documents_go(spark, tmp_path):
    rng = random.Random(3)
    pool = ["", "short", "Ten chars!", " ten CHARS! ", "\x0bÉcole normale\t", "école normale", "\x1cten chars!", "一二三四五六七八九十", *(f"line number {i}" for i in range(40))]
    texts = [None, "", "\n\n", "x" * 50_000] + ["\n".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(300)]
    rows = [(101 * i % 1009, t, -1, "made up") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, position int, h1 string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.repeated_lines(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a line of text"), (1, "a line of text"), (1, "new\na line of text"), (None, "a line of text\nonly here, really"), (2, None)]
    got = drop_known_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got) == [
        (0, "only here, really", 1), (1, "a line of text", 0), (1, "a line of text", 0), (1, "new\na line of text", 0), (2, "", 0)]
    assert drop_known_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_later_session_adds_to_the_runs(spark, tmp_path):
    history = str(tmp_path / "runs")

    def kept(session, rows):
        docs = session.createDataFrame(rows, "doc_id long, text string")
        return {r.doc_id: r.text for r in drop_known_lines(docs, batches=2, history=history).collect()}

    first = [(i, f"the line of document {i}\na line that all have") for i in range(6)]
    assert kept(spark, first)[5] == "the line of document 5"
    later = [(i, f"the line of document {i - 6}\nand one more of {i}") for i in range(6, 12)]
    for _ in range(2):
        assert kept(spark.newSession(), later) == {i: f"and one more of {i}" for i in range(6, 12)}
    assert kept(spark, first)[0] == first[0][1]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
