from riskledger.llm.decontaminate import find_items

ITEM = "A train leaves Paris at 9.30 and travels 120 km while Anna waits 40 minutes, then walks another 120 m to meet Tom before lunch"
FILLER = "nothing to see in these words that fill the page with some talk of weather and food "


def test_items_copied_and_asked_anew(spark):
    anew = (ITEM.replace("120", "75").replace("Anna", "Maria").replace("Tom", "Ali").replace("km", "miles")
            .replace("9.30", "11"))
    torn = ITEM.replace("travels 120", "travels 75")  # 120 stands for two values
    texts = {1: FILLER + ITEM + " " + FILLER, 2: ITEM.upper(), 3: FILLER * 3 + anew, 4: torn, 5: FILLER, 6: None, 7: "",
             8: ITEM[:40], 9: FILLER * 3000 + ITEM.replace(" ", "\n"), 10: "1 2 3 4 5 6 7 8 9 10 11 12", 11: (ITEM + " ") * 2}
    rows = [(i, t, "made up", 1) for i, t in texts.items()] + [(1, texts[1], "made up", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, item_id int")
    items = [(1, ITEM), (1, ITEM), (2, None), (3, ""), (4, "too short"), (5, "1 2 3 4 5 6 7 8 9 10 11 12")]
    got = {(r.doc_id, r.item_id): r for r in find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert sorted(got) == [(1, 1), (2, 1), (3, 1), (9, 1), (10, 5), (11, 1)]
    assert [got[i, 1].exact for i in (1, 2, 3, 9, 11)] == [True, True, False, True, True]
    assert got[1, 1].at_word == len(FILLER.split()) and got[1, 1].n_words == len(ITEM.split()) and got[11, 1].at_word == 0


def test_changed_passages(spark):
    words = ITEM.split()
    long = " ".join(f"{w} {v}" for w in ("green", "old", "wet", "tall", "thin") for v in "dogs cats birds fish bees ants owls".split())
    texts = {1: " ".join([*words[:12], "often", *words[12:]]), 2: " ".join(words[:13] + words[14:]),
             3: ITEM.replace("Anna", "Maria Lopez").replace("Tom", "Jean Luc Roy"), 4: " ".join(words[:12]) + " " + FILLER * 9 + " ".join(words[13:]),
             5: FILLER + " ".join(long.split()[:26]), 6: FILLER + " ".join(words[:9])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, long)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_items(docs, items, share=0.6).collect()}
    assert sorted(got) == [(1, 1), (2, 1), (3, 1), (5, 2)]
    assert got[1, 1].n_words == len(words) + 1 and got[5, 2].n_words == 26 and got[5, 2].share < 0.5
    assert [got[k].exact for k in sorted(got)] == [False, False, False, True]


def test_items_without_windows(spark):
    texts = {1: "they ask: What is 7 times 8? and again what is 7 times 8", 2: "what is 7 times 9", 3: "what is 7", 4: "times 8",
             5: FILLER + "3 5 7 11 13 17 19 23 29 next", 6: "3 5 7 11 13 17 19 23 31 next", 7: "Why?",
             8: "so what is 12 times 30, and what is 7 times 8", 9: "what is 7 times 7", 10: "what is seven times 8"}
    items = [(1, "What is 7 times 8?"), (2, "3 5 7 11 13 17 19 23 29 next"), (3, "why"), (4, "?!")]
    found = find_items(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.at_word, r.n_words, r.share, r.exact) for r in found) == [
        (1, 1, 2, 5, 1.0, True), (2, 1, 0, 5, 1.0, False), (5, 2, len(FILLER.split()), 10, 1.0, True), (7, 3, 0, 1, 1.0, True), (8, 1, 7, 5, 1.0, True)]


def test_letter_case(spark):
    item = "Élise Weiß fährt über die Straße nach Köln und zählt dort 12 große Äpfel, dann isst Émile zwei davon"
    rows = [(1, item.upper()), (2, item.lower()), (3, item.title()), (4, item.upper().replace("12", "15"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Made up for the test: a text with a byte that is not UTF-8.
    broken = spark.createDataFrame([(5, b"\xff " + item.upper().encode())], "doc_id long, text binary")
    docs = docs.union(broken.select("doc_id", broken["text"].cast("string")))
    found = find_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.exact) for r in found) == [(1, True), (2, True), (3, True), (4, False), (5, True)]


def test_corpus_leaks(spark, mid_dir):
    docs, items = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r.doc_id: " ".join((r.text or "").split()) for r in docs.collect()}
    want = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if " ".join(r.text.split()) in t}
    got = {(r.doc_id, r.item_id) for r in find_items(docs, items).filter("exact").collect()}
    assert want and got >= want
    assert len(got) <= 1.1 * len(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, ITEM)], "doc_id long, item_id long, text string")
    assert find_items(none, some).count() == find_items(some, none).count() == 0
