"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import WORDS, WORDS_AGAIN, Words, find_words, mix, slices, windows

BITS = 18
UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
PLAIN = np.isin(np.arange(256) & 0xDF, list(range(ord("A"), ord("Z") + 1))) | (np.arange(256) > 127)

#: Learning rate, its smoothing, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.0
#: Labelled documents to learn from at most, and how often each is seen.
MOST_EXAMPLES, EPOCHS = 12_000, 3


def shapes(words: Words) -> np.ndarray:
    """What a word looks like: capitals, its last mark, and whether it repeats the one before."""
    capitals = np.concatenate([[0], np.cumsum(UPPER[words.data])])
    last = words.data[words.end - 1].astype(np.uint64) if len(words.end) else np.empty(0, np.uint64)
    last[PLAIN[last]] = 0
    again = np.concatenate([[False], words.hash[1:] == words.hash[:-1]])[: len(last)]
    shouted = capitals[words.end] - capitals[words.start] > 1
    return mix((last << np.uint64(2)) + (shouted.astype(np.uint64) << np.uint64(1)) + again.astype(np.uint64) + np.uint64(1))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of hashed n-grams: row, bin and value, sorted by row and bin, each row of length 1.

    The n-grams are single words and pairs, of the words and of their shapes.
    """
    words = find_words(texts)
    row, shape = words.row, shapes(words)
    pairs = np.flatnonzero(row[1:] == row[:-1])
    grams = [mix(words.hash), windows(words.hash, 2)[pairs], mix(shape), windows(shape, 2, WORDS_AGAIN)[pairs]]
    rows = np.concatenate([row, row[pairs], row, row[pairs]]).astype(np.int64)
    key, count = np.unique((rows << BITS) + (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    rows, value = key >> BITS, np.sqrt(count)
    norm = np.sqrt(np.bincount(rows, value * value, len(texts)))
    return rows, key & ((1 << BITS) - 1), value / norm[rows]


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text: a sparse dot product; the last weight is the constant."""
    rows, bins, value = features(texts)
    return 1 / (1 + np.exp(-np.bincount(rows, weights[bins] * value, len(texts)) - weights[-1]))


def fit(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights learned by FTRL-proximal updates, one example after the other."""
    examples = []
    for at in range(0, len(texts), 100):
        rows, bins, value = features(pa.array(texts[at : at + 100], pa.large_string()))
        ends = np.searchsorted(rows, np.arange(len(texts[at : at + 100]) + 1))
        bins, value = bins.astype(np.int32), value.astype(np.float32)
        examples += [(bins[a:b].copy(), value[a:b].copy()) for a, b in zip(ends, ends[1:], strict=False)]
    z, n, order = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1), np.random.default_rng(7)

    def weight(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for k in order.permutation(len(texts)):
            i, x = np.append(examples[k][0], 1 << BITS), np.append(examples[k][1], 1.0)
            w = weight(i)
            gradient = (1 / (1 + np.exp(-(w @ x))) - labels[k]) * x
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / ALPHA * w
            n[i] += gradient**2
    return weight(np.arange(len(z)))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> np.ndarray:
    """Weights from ``labels`` (doc_id, quality 0 or 1), at most ``most`` of them in pseudo-random order.

    Other or missing labels are left out, and a document labelled twice has the better label. All tasks search the
    documents for the sample; only the sample, which is bounded, goes to the one task that learns. A label whose
    document comes several times has as many examples. Without examples every text gets the score 0.5.
    """
    chosen = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["text"] or "", r["quality"]) for batch in batches for r in batch.to_pylist())
        if not rows:
            return
        weights = fit([text for _, text, _ in rows], [label for *_, label in rows])
        yield pa.record_batch([pa.array([weights.astype("<f4").tobytes()])], ["weights"])

    learned = examples.select("doc_id", "text", "quality").repartition(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(learned[0]["weights"], "<f4").astype(float) if learned else np.zeros((1 << BITS) + 1)


def score_quality(docs: DataFrame, weights: np.ndarray, least: float = 0.3) -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from ``least`` on).

    Every row with its whole text is scored; null and empty texts get the score of a text without
    words. Columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                yield pa.record_batch([*part.columns, pa.array(scores(part.column("text"), shared.value))], [*part.schema.names, "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{columns}, score double").withColumn("predicted", (F.col("score") >= least).cast("int"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
