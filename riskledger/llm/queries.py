"""Corpus queries: each takes a session and the folder with the tables and
applies one operator to a whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.bpe import encode_decode
from riskledger.llm.collocations import collocations, frequent_phrases
from riskledger.llm.decontaminate import find_items
from riskledger.llm.digest_index import DigestIndex, id_ranges, text_digest
from riskledger.llm.importance_sampling import draw, weigh
from riskledger.llm.lexical_packing import pack_similar
from riskledger.llm.line_runs import drop_known_lines
from riskledger.llm.packed_ids import count_from_first_file, read_token_files, write_token_files
from riskledger.llm.repeated_text import drop_repeated_text
from riskledger.llm.set_join import group_similar
from riskledger.llm.toxicity import score, train
from riskledger.llm.url_cascade import judge_urls
from riskledger.session import work_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    coded = encode_decode(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as packed token files, read them back and give each
    document's place, length and checksum."""
    path = work_path(spark, "token-files", fresh=True)
    write_token_files(read(spark, root, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=1)
    found = read_token_files(spark, path).select(
        "file", F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return count_from_first_file(found).select("doc_id", "start", "n_tokens", "ids_crc32")


#: Host, path and action of each URL rule.
URL_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, action)
"""


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_urls(read(spark, root, "pages"), spark.sql(URL_RULES))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the newest document of equal text. The newer half
    of the corpus enters the index first."""
    docs = read(spark, root, "documents")
    stored = work_path(spark, "digests", fresh=True)
    docs.select(F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("digest")).write.parquet(stored)
    digests = spark.read.parquet(stored)
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    index = DigestIndex(spark, name, work_path(spark, name))
    for part in reversed(id_ranges(digests, "id", 2)):
        index.add(digests.filter(part))
    return index.judge(digests).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the digest of what is left of each document once lines
    of earlier documents are gone."""
    left = drop_known_lines(read(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """One document in five, which no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels").filter(~held_out(F.col("doc_id"))))
    return score(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"), "flagged")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as
    components."""
    return group_similar(read(spark, root, "documents"), width=3, percent=90)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to passages of 100 bytes that came before."""
    left = drop_repeated_text(read(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens, each filled with documents that its
    first one resembles: place and checksum of every piece."""
    pieces = pack_similar(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents with 20 words and more, drawn by how much
    they resemble the benchmark texts."""
    weighed = weigh(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return draw(weighed, percent=25, min_words=20).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words of each language."""
    found = collocations(frequent_phrases(read(spark, root, "documents")))
    return found.withColumn("rank", F.col("rank").cast("long"))
