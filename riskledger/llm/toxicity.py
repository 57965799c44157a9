"""A convolutional text classifier for toxic documents.

Every word has hashed embeddings, of the whole word and of its first letters,
which share what compounds of one stem have in common. Filters over one, two
and three words are pooled by their maximum over the whole text, so a few
toxic words tell in a long text too. The model is trained with numpy on a
bounded sample; scoring is a step without shuffle. The language of a text
never enters its score, only the threshold from which it is flagged, which is
set by all labelled documents that the model was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from riskledger.llm.bit_filter import bits_of, passing
from riskledger.llm.texts import DIGIT, LETTER, LOWER, blocks, flat, running_hash, span_hash, words
from riskledger.llm.workers import ship_package

#: Bytes of text scored at a time: each word takes some hundred bytes more.
BLOCK = 250_000
BUCKETS = 1 << 16
#: Steps of the log odds in which scores are counted for the thresholds.
STEP = 1 / 64
#: Bytes from the start of a word that have an embedding of their own.
PREFIXES = (4, 5)


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and of its prefixes, and the number of each
    text's first word."""
    starts, ends, first = words(data, offsets, (LETTER | DIGIT)[data])
    sums = running_hash(LOWER[data])
    spans = [ends, *(np.minimum(starts + n, ends) for n in PREFIXES)]
    ids = [(span_hash(sums, starts, e) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48) for k, e in enumerate(spans)]
    return np.stack(ids, 1).astype(np.uint16), first


@dataclass
class ToxicityModel:
    """``embeddings`` has a row per bucket; ``filters`` an array of shape
    (words, size of an embedding, filters) per width."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)
    other_threshold: float = 0.5  # of languages without one

    def tables(self) -> np.ndarray:
        """What each bucket adds to each filter, for every word of the filter."""
        return np.concatenate([self.embeddings @ w for f in self.filters for w in f], 1).astype(np.float32)


def responses(added: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Each filter at each word; ``added[k]`` is what the k-th word from there
    adds. Filters reach no further than their text."""
    out = added[0].copy()
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(out))
    for k in range(1, len(added)):
        inside = np.flatnonzero(left > k)
        out[inside] += added[k][inside + k]
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[np.ndarray], labels: np.ndarray, size: int = 12, filters: int = 8, widths: tuple[int, ...] = (1, 2, 3),
        epochs: int = 5, batch: int = 64, rate: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Train on word ids per text by AdaGrad on the log loss. Only the word at
    which a filter is strongest learns from a text."""
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        rng.normal(0, 0.1, (BUCKETS, size)), [rng.normal(0, 0.5 / w, (w, size, filters)) for w in widths],
        np.zeros(filters * len(widths)), rng.normal(0, 0.5, filters * len(widths)), float(np.log((labels.mean() + 0.01) / 1.01)))
    squares: dict[str, np.ndarray] = {}

    def step(name: str, value: np.ndarray, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        seen = squares.setdefault(name, np.full(value.shape, 1e-6))
        seen[rows] += slope ** 2
        value[rows] -= rate * slope / np.sqrt(seen[rows])

    intercept = np.array([model.intercept])
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            own = [texts[i] if len(texts[i]) else np.zeros((1, 1 + len(PREFIXES)), np.uint16) for i in some]
            first = np.concatenate([[0], np.cumsum([len(x) for x in own])])
            ids = np.concatenate(own)
            x = sum(model.embeddings[ids[:, j]] for j in range(ids.shape[1]))
            best, pooled = [], []
            for w in model.filters:
                out = responses([x @ part for part in w], first)
                top = np.array([a + out[a:b].argmax(0) for a, b in zip(first[:-1], first[1:], strict=True)])
                best.append(top)
                pooled.append(np.take_along_axis(out, top, 0))
            raw = np.concatenate(pooled, 1) + model.bias
            hidden = np.maximum(raw, 0)
            error = (sigmoid(hidden @ model.weights + intercept) - labels[some]) / len(some)
            back = error[:, None] * model.weights * (raw > 0)
            step("weights", model.weights, error @ hidden)
            step("intercept", intercept, np.array([error.sum()]))
            step("bias", model.bias, back.sum(0))
            rows, slopes = [], []
            for n, (w, top) in enumerate(zip(model.filters, best, strict=True)):
                g, change = back[:, n * filters:(n + 1) * filters], np.zeros_like(w)
                for k in range(len(w)):
                    inside = top + k < first[1:, None]
                    here = np.minimum(top + k, len(x) - 1)
                    change[k] = np.einsum("bf,bfd->df", g * inside, x[here])
                    rows.append(ids[here].reshape(-1, ids.shape[1]))
                    slopes.append(((g * inside)[..., None] * w[k].T).reshape(-1, size))
                step(f"filter{n}", w, change)
            touched, place = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(touched), size))
            np.add.at(total, place.reshape(-1, ids.shape[1]), np.concatenate(slopes)[:, None, :])
            step("embeddings", model.embeddings, total, touched)
    model.intercept = float(intercept[0])
    return model


def score_texts(tables: np.ndarray, model: ToxicityModel, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Scores of texts given by word ids; a text without words has that of
    filters that find nothing."""
    added = sum(tables[ids[:, j]] for j in range(ids.shape[1]))
    filled = np.diff(first) > 0
    pooled = np.zeros((len(filled), len(model.bias)), np.float32)
    column = done = 0
    for w in model.filters:
        n = w.shape[2]
        parts = [added[:, column + k * n:column + (k + 1) * n] for k in range(len(w))]
        if filled.any():
            pooled[filled, done:done + n] = np.maximum.reduceat(responses(parts, first), first[:-1][filled], 0)
        column, done = column + len(w) * n, done + n
    hidden = np.maximum(pooled + model.bias, 0) * filled[:, None]
    return sigmoid(hidden @ model.weights + model.intercept)


def best_threshold(steps: np.ndarray, documents: np.ndarray, toxic: np.ndarray) -> float:
    """The log odds with the highest F1, between two of the given steps, which
    have so many documents and toxic ones."""
    order = np.argsort(-steps)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(documents[order]) + toxic.sum())
    k = int(np.argmax(f1))
    below = steps[order[k + 1]] + 1 if k + 1 < len(order) else steps[order[k]]
    return float((steps[order[k]] + below) / 2 * STEP)


def set_thresholds(model: ToxicityModel, docs: DataFrame, truth: DataFrame, prior: float) -> None:
    """Score all documents (id, text, lang) that have a label in ``truth`` (id,
    label) and set the threshold of each language. To its own counts come those
    of all languages, scaled to ``prior`` toxic documents."""
    labelled = bits_of(truth, F.xxhash64("id"))
    shared = docs.sparkSession.sparkContext.broadcast((model.tables(), model, labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, model, labelled = shared.value
        for batch in batches:
            for block in blocks(batch.filter(pa.array(passing(labelled, batch.column("order").to_numpy()))), "text", BLOCK):
                found = score_texts(tables, model, *word_ids(*flat(block.column("text"))))
                steps = np.floor(np.log(found / (1 - found)) / STEP).astype(np.int64)
                yield pa.RecordBatch.from_arrays([block.column("id"), block.column("lang"), pa.array(steps)], ["id", "lang", "step"])

    # Texts stay where they are: only their scores are joined to the labels.
    scored = docs.withColumn("order", F.xxhash64("id")).mapInArrow(
        run, f"id {docs.schema['id'].dataType.simpleString()}, lang string, step long")
    counts = scored.join(truth, "id").groupBy(F.coalesce("lang", F.lit("")).alias("lang"), "step").agg(
        F.count("*").alias("documents"), F.sum("label").alias("toxic")).toArrow()
    langs = np.array(counts["lang"].to_pylist(), object)
    steps, documents, toxic = (counts[c].to_numpy() for c in ("step", "documents", "toxic"))
    if not toxic.sum():
        return
    each, place = np.unique(steps, return_inverse=True)
    all_documents, all_toxic = np.bincount(place, documents), np.bincount(place, toxic)
    # Few toxic documents in all move the common threshold little from 0.5.
    common = best_threshold(each, all_documents, all_toxic) * toxic.sum() / (toxic.sum() + prior)
    model.other_threshold = float(sigmoid(common))
    scale = prior / toxic.sum()
    for lang in set(langs.tolist()):
        own = langs == lang
        counts = [np.bincount(place[own], x[own], len(each)) + scale * y for x, y in ((documents, all_documents), (toxic, all_toxic))]
        model.thresholds[lang] = float(sigmoid(best_threshold(each, *counts)))


def train(docs: DataFrame, labels: DataFrame, sample: int = 8_000, calibration: float = 0.2, prior: float = 20,
          id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          label_column: str = "toxic") -> ToxicityModel:
    """Fit a model on the whole texts of at most ``sample`` labelled documents,
    chosen by a hash of their ids.

    The share ``calibration`` of all labelled documents, or more where the
    sample is full, is kept out of the training. All of these are scored and
    set the threshold of each language, where all languages together weigh as
    much as ``prior`` toxic documents of its own: the fewer a language has, the
    closer it is to the common threshold. Labels that are null, or that name no document, are
    left out; of contradicting labels for a document, toxic counts. With no
    labels at all, every text scores the same.
    """
    ship_package(docs.sparkSession)
    # Ids of one type have one hash.
    truth = (labels.filter(F.col(label_column).isNotNull()).groupBy(F.col(id_column).cast(docs.schema[id_column].dataType).alias("id"))
             .agg(F.max(F.col(label_column).cast("int")).alias("label")))
    chosen = truth.orderBy(F.xxhash64("id"), "id").limit(sample)
    documents = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"),
                        (docs[lang_column] if lang_column in docs.columns else F.lit(None)).cast("string").alias("lang"))
    # The sample has a fixed size, so it can go to every executor.
    texts = documents.join(F.broadcast(chosen), "id").select("text", "lang", "label", F.xxhash64("id").alias("order"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                ids, first = word_ids(*flat(block.column("text")))
                raw = [ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(raw, pa.binary()), *(block.column(c) for c in ("lang", "label", "order"))],
                    ["ids", "lang", "label", "order"])

    rows = texts.mapInArrow(features, "ids binary, lang string, label int, order long").toArrow().sort_by("order")
    ids = [np.frombuffer(x.as_buffer(), np.uint16).reshape(-1, 1 + len(PREFIXES)) for x in rows["ids"]]
    toxic = rows["label"].to_numpy().astype(float)
    kept_out = int(len(ids) * calibration)
    model = fit(ids[kept_out:], toxic[kept_out:]) if len(ids) else fit([], np.zeros(1))
    if len(ids):
        first, last = (rows["order"][i].as_py() for i in (kept_out, len(ids) - 1))
        set_thresholds(model, documents, truth.filter(~F.xxhash64("id").between(first, last)), prior)
    return model


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang") -> DataFrame:
    """All rows and columns of ``docs`` with ``toxic_score`` from 0 to 1 and
    ``flagged``, whether it reaches the threshold of the row's language. Null
    and empty texts have the score of a text in which nothing is found. Input
    columns of those two names are replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.tables(), model))  # of fixed size
    names = [c for c in docs.columns if c not in ("toxic_score", "flagged")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, model = shared.value
        for batch in batches:
            for block in blocks(batch, text_column, BLOCK):
                found = score_texts(tables, model, *word_ids(*flat(block.column(text_column))))
                langs = block.column(lang_column).to_pylist() if lang_column in names else [None] * len(found)
                cut = np.array([model.thresholds.get(x or "", model.other_threshold) for x in langs])
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(found), pa.array(found >= cut)],
                                                 [*names, "toxic_score", "flagged"])

    kept = docs.select(*names)
    schema = StructType([*kept.schema, StructField("toxic_score", DoubleType()), StructField("flagged", BooleanType())])
    return kept.mapInArrow(run, schema)
