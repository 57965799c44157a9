"""Prepares a corpus for training: drops toxic documents, repeated lines, near
copies and documents with benchmark items, and encodes what is left.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet(...)

The folder holds the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, toxic) and ``benchmark`` (item_id, text). Each
stage is stored before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.bit_filter import without
from riskledger.llm.bpe import encode_decode
from riskledger.llm.decontaminate import find_items
from riskledger.llm.line_runs import drop_known_lines
from riskledger.llm.set_join import group_similar
from riskledger.llm.toxicity import score, train
from riskledger.session import work_path


#: Words of a benchmark item that a document must hold to be dropped.
LEAST_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that reach the toxicity threshold of their language go."""
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    rows = docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("row"))
    return score(rows, model).filter("NOT flagged").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines that an earlier document has go; the documents stay."""
    left = drop_known_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word shingles, the one
    with the smallest id stays."""
    groups = group_similar(docs, width=5, percent=80)
    return without(docs, "doc_id", groups.filter("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a benchmark item go, also one asked anew. A few
    words in a row, such as an item of one word, prove nothing."""
    leaks = find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet")).filter(F.col("n_words") >= LEAST_WORDS)
    return without(docs, "doc_id", leaks.select("doc_id").distinct().checkpoint())  # read twice


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, ids``: the token ids as little-endian unsigned 32-bit
    integers."""
    coded = encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, ids`` of every document that the stages keep.

    Null and empty texts and languages pass all stages and are encoded as no
    ids; repeated rows stay repeated unless they are near copies of a document
    with a smaller id. Further columns are carried along up to the last stage,
    whatever their names. An empty table gives an empty result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name.replace(' ', '-')}", fresh=True)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
