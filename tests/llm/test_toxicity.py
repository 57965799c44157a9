import random
import zlib

from riskledger.llm import queries
from riskledger.llm.toxicity import score, train


def corpus(n):
    """Texts made up for the test: a few marker words make a text toxic."""
    rng = random.Random(1)
    for i in range(n):
        words = ["".join(rng.choices("aeionrst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(4, 60))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Blarg,", "zonk", f"quwex{rng.choice('aeio')}n"]))
        yield i, " ".join(words), rng.choice(["en", "fr"]), int(toxic)


def test_held_out_documents(spark, tmp_path):
    rows = [*corpus(1500)]
    odd = [(5000, None, None), (5001, "", "en"), (5002, " \n", "xx"), (5003, "word " * 30_000 + "zonk", "en")]
    docs = spark.createDataFrame([r[:3] for r in rows] + odd, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, y) for i, _, _, y in rows] + [(1, None), (9999, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in queries.toxicity_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    unseen = [(i, y) for i, _, _, y in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].held_out for i, _ in unseen)
    assert sum(got[i].predicted == y for i, y in unseen) / len(unseen) > 0.95
    assert sum(got[i].flagged == y for i, y in unseen) / len(unseen) > 0.95
    assert got[5003].predicted == 1 and got[5000].predicted == got[5001].predicted == got[5002].predicted == 0


def test_thresholds_use_all_labels(spark):
    """Few of the toxic documents are in the sample, all others set the cut."""
    rows = [(i, text, "de" if i % 20 == 0 else lang, toxic) for i, text, lang, toxic in corpus(1500)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    model = train(docs, spark.createDataFrame([(i, y) for i, _, _, y in rows], "doc_id int, toxic int"), sample=400)
    assert set(model.thresholds) == {"de", "en", "fr"}
    found = {r.doc_id: r for r in score(docs, model).collect()}
    for lang in model.thresholds:
        own = [(found[i].flagged, found[i].toxic_score >= 0.5, y) for i, _, x, y in rows if x == lang]
        assert sum(flagged == y for flagged, _, y in own) >= sum(half == y for _, half, y in own) > 0.8 * len(own)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 7.0), (1, None, 8.0)], "doc_id long, text string, toxic_score double")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    found = score(docs, model)
    assert found.columns == ["doc_id", "text", "toxic_score", "flagged"]
    assert [0 <= r.toxic_score <= 1 for r in found.collect()] == [True, True]
