"""Remove passages that repeat across documents, found level by level.

The first level looks at short windows of words, later ones at windows of twice the length, up to the
length that counts. Only where a short window is also in another text can a longer one be, so each level
reads just the places that the level before left, and the search ends when none are left. On a level
below the last, a long window is represented by the short one of least hash inside it: equal long windows
have equal representatives, and neighbours mostly share theirs, so few rows stand for a whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table
from .words import WORDS_AGAIN, find_words, slices, windows

#: Stands for a missing doc_id, which comes after all others.
NO_ID = (1 << 63) - 1
PLACES = "key long, check int, first int, last int"


def least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values that follow one another."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def covered(spans: list[dict], n: int, more: int = 0) -> np.ndarray:
    """Which of ``n`` places lie in spans of first and last place, each ``more`` longer."""
    change = np.zeros(n + 1, np.int64)
    for span in spans:
        change[span["first"]] += 1
        change[min(n, span["last"] + more + 1)] -= 1
    return np.cumsum(change[:n]) > 0


def word_places(texts: pa.Array, spans: list[list[dict]] | None, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Representatives of the windows of each text: row, key, check, first and last window they stand for."""
    words = find_words(texts)
    row, start = words.row, np.cumsum(words.count) - words.count
    if len(row) < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    key = least_in(windows(words.hash, length), window - length + 1)
    wanted = row[: len(key)] == row[window - 1 :]
    if spans is not None:
        wanted &= np.concatenate([covered(s, int(n)) for s, n in zip(spans, words.count, strict=True)])[: len(key)]
    at = np.flatnonzero(wanted)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (key[at[1:]] != key[at[:-1]]) | (row[at[1:]] != row[at[:-1]])
    first = at[new]
    last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
    check = windows(words.hash, window, WORDS_AGAIN)[first] >> np.uint64(33) if length == window else np.zeros(len(first))
    return row[first], key[first].view(np.int64), check.astype(np.int32), first - start[row[first]], last - start[row[first]]


def digest_words(text: str | None) -> tuple[int, str]:
    """Number of words, and the digest of the words joined by one space."""
    words = (text or "").encode().split()
    return len(words), hashlib.sha256(b" ".join(words)).hexdigest()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [digest_words(text.as_py()) for text in batch.column("text")]
        columns = [*batch.select(["doc_id", "_id", "_text"]).columns, pa.array([n for n, _ in found], pa.int64()), pa.array([d for _, d in found], pa.string())]
        yield pa.record_batch(columns, ["doc_id", "_id", "_text", "n_words", "digest"])


def _first_level(length: int, window: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                same = np.array([int(digest_words(text.as_py())[1][:15], 16) for text in part.column("text")], np.int64)
                once = np.sort(np.unique(same, return_index=True)[1])
                row, *places = word_places(part.column("text").take(pa.array(once)), None, length, window)
                yield pa.record_batch([pa.array(same[once][row]), *_typed(places)], ["same", "key", "check", "first", "last"])

    return work


def _next_level(length: int, window: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, *places = word_places(part.column("text"), part.column("spans").to_pylist(), length, window)
                owner = [part.column(name).take(pa.array(row)) for name in ("_id", "_nth")]
                yield pa.record_batch([*owner, *_typed(places)], ["_id", "_nth", "key", "check", "first", "last"])

    return work


def _typed(places: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array(p, t) for p, t in zip(places, (pa.int64(), pa.int32(), pa.int32(), pa.int32()), strict=True)]


def _cut(window: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("repeated").to_pylist(), strict=True):
                words = text.as_py().encode().split()
                gone = covered(spans, len(words), window - 1)
                left = b" ".join(compress(words, ~gone))
                rows.append((int(gone.sum()), hashlib.sha256(left).hexdigest(), left.decode()))
            removed, digest, left = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [*batch.select(["_id", "_text"]).columns, pa.array(removed, pa.int64()), pa.array(digest, pa.string()), pa.array(left, pa.string())]
            yield pa.record_batch(columns, ["_id", "_text", "n_removed", "kept_sha256", "kept_text"])

    return work


def remove_repeats(docs: DataFrame, window: int = 50, first: int = 25) -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a document with a smaller doc_id.

    Result, one row for each row of ``docs`` (doc_id: long, text): doc_id, n_words, n_removed, kept_sha256
    (of the words left, joined by one space) and kept_text (those words where some but not all were
    removed, else null). Windows are judged on the texts as given. Repeats inside one document stay. A
    null text has no words; rows without doc_id come after all others. Of different texts with one doc_id
    neither removes from the other.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.xxhash64("text").alias("_text"))
    known = checkpoint_table(docs.mapInArrow(_summarise, "doc_id long, _id long, _text long, n_words long, digest string"), "word-digests")
    # Of equal texts only the first is searched: all windows of the others stand in it too.
    texts = known.where(F.col("n_words") >= window).groupBy("digest").agg(F.min(F.struct("_id", "_text")).alias("own")).select("digest", "own.*")
    texts = texts.withColumn("_nth", F.row_number().over(W.partitionBy("_id").orderBy("digest")) - 1)

    length = min(first, max(1, window // 2))
    places = docs.select("text").mapInArrow(_first_level(length, window), f"same long, {PLACES}")
    found = places.join(_shared(places, "same"), ["key", "check"], "left_semi").groupBy("same").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    # The same 60 bits of the digest as in the first level.
    named = texts.withColumn("same", F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")).join(found, "same")
    # Repeated rows go by the keys of the join, so that whole texts are shuffled only once.
    left = checkpoint_table(docs.drop("doc_id").join(named.select("_id", "_text", "_nth", "spans"), ["_id", "_text"]).dropDuplicates(["_id", "_text"]), "repeated-passages")
    while 2 * length < window and not left.isEmpty():
        length *= 2
        places = left.mapInArrow(_next_level(length, window), f"_id long, _nth int, {PLACES}")
        found = places.join(_shared(places, "_id"), ["key", "check"], "left_semi").groupBy("_id", "_nth").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
        left = checkpoint_table(left.drop("spans").join(found, ["_id", "_nth"]), "repeated-passages")
    places = left.mapInArrow(_next_level(window, window), f"_id long, _nth int, {PLACES}")
    later = places.join(_shared(places, "_id"), ["key", "check"]).where("_id > least")
    repeated = later.groupBy("_id", "_nth").agg(F.collect_list(F.struct("first", "last")).alias("repeated"))
    cut = left.drop("spans").join(repeated, ["_id", "_nth"]).mapInArrow(_cut(window), "_id long, _text long, n_removed long, kept_sha256 string, kept_text string")

    copies = known.join(texts.select("digest", F.col("_id").alias("_first")), "digest", "left")
    whole = F.coalesce(F.col("_id") > F.col("_first"), F.lit(False))
    return copies.join(cut, ["_id", "_text"], "left").select(
        "doc_id", "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        F.when(~whole & (F.col("n_removed") < F.col("n_words")), F.col("kept_text")).alias("kept_text"),
    )


def _shared(places: DataFrame, owner: str) -> DataFrame:
    """Keys that more than one owner has, with the least.

    They are a table of their own, so that Spark can split the places of a frequent key when it joins them.
    """
    shared = places.groupBy("key", "check").agg(F.min(owner).alias("least"), F.max(owner).alias("most")).where("least < most").drop("most")
    return checkpoint_table(shared, "shared-windows")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept_text")
