"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has 32 short values. Cut into ten chunks of three or four, two signatures that differ in at most
19 values have a chunk with at most one difference, so they share one of the chunk's keys that leave one
value out. Texts meet by these keys; what a key gathers is compared by signature inside one task, and
what that links is confirmed on the full sets of shingles. Neither step writes out pairs: each task
returns one link per text to its group. Equal sets are one text throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table
from .groups import Union, connected, in_block_pairs, mark_listed, runs
from .words import find_words, mix, slices, windows

SHINGLE = 5
#: Values of a signature, and chunks that they are cut into.
VALUES, CHUNKS = 32, 10
#: Signatures that meet and differ in more values than this are not compared further. At the similarity
#: asked for, 8 of 32 values differ on average, and more than 18 in about one pair of 50,000.
MOST_DIFFERENT = 18
#: Texts under one key, and shingles of one group, that are compared in one place.
TEXTS_PER_BLOCK, SHINGLES_PER_BLOCK = 4096, 2_000_000

FACTORS = np.random.default_rng(11).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, as sorted hashes one text after the other, and their numbers.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words = find_words(texts, lower=True)
    row, n = words.row, len(texts)
    key = windows(words.hash, SHINGLE)
    inside = np.flatnonzero(row[: len(key)] == row[SHINGLE - 1 :]) if len(key) else np.empty(0, np.int64)
    first = np.cumsum(words.count) - words.count
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE))
    whole = np.array([windows(words.hash[first[i] : first[i] + words.count[i]], words.count[i])[0] + np.uint64(words.count[i]) for i in short], np.uint64)
    rows, keys = np.concatenate([row[inside], short]), np.concatenate([key[inside], whole])
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.bincount(rows[new], minlength=n)


def signatures(keys: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The signature of each set that is not empty: 16 bits of the least product for every factor."""
    first = (np.cumsum(count) - count)[count > 0]
    if not len(first):
        return np.empty((0, VALUES), "<u2")
    return np.stack([mix(np.minimum.reduceat(keys * f, first)).astype("<u2") for f in FACTORS], axis=1)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For every signature, each chunk with each of its values left out, as one number."""
    values, keys = signature.astype(np.uint64), []
    for chunk in np.array_split(np.arange(VALUES), CHUNKS):
        for out in chunk:
            key = np.full(len(values), out, np.uint64)
            for k in chunk[chunk != out]:
                key = key << np.uint64(16) | values[:, k]
            keys.append(mix(key + (np.uint64(len(chunk)) << np.uint64(56))))
    return np.stack(keys, axis=1).astype(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (null if empty) and its signature, for every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, count = shingle_sets(part.column("text"))
                ends, held = np.cumsum(count), count > 0
                digests = [digest_of(keys[end - n : end]) if n else None for end, n in zip(ends, count, strict=True)]
                rows = iter(signatures(keys, count))
                signed = [next(rows).tobytes() if h else None for h in held]
                yield pa.record_batch([part.column("doc_id"), pa.array(count, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, n_shingles long, digest binary, signature binary")


def digest_of(keys: np.ndarray) -> bytes:
    return hashlib.blake2b(keys.tobytes(), digest_size=16).digest()


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link texts of one key whose signatures are near."""
    for rows in runs(batches, "place", "key"):
        signature = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(-1, VALUES)
        groups, others = Union(len(signature)), np.flatnonzero(rows["side"] == 1)
        for i in np.flatnonzero(rows["side"] == 0).tolist():
            against = others if len(others) else np.arange(i + 1, len(signature))
            groups.link(i, against[(signature[against] != signature[i]).sum(1) <= MOST_DIFFERENT])
        yield _links(groups, rows["node"])


def _confirm(percent: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link texts of one group that share enough shingles."""
        for rows in runs(batches, "place", "component"):
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            size = np.array([len(s) for s in sets])
            numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
            ends, held = np.cumsum(size), np.zeros(int(numbers.max()) + 1, np.int32)
            groups, two = Union(len(sets)), bool((rows["side"] == 1).any())
            # Rows of the second block follow those of the first, so later texts are the ones to compare with.
            after = int((rows["side"] == 0).sum()) if two else 0
            for i in range(after if two else len(sets) - 1):
                mine = numbers[ends[i] - size[i] : ends[i]]
                begin = max(after, i + 1)
                held[mine] = 1
                shared = np.add.reduceat(held[numbers[ends[begin] - size[begin] :]], ends[begin:] - size[begin:] - (ends[begin] - size[begin]))
                held[mine] = 0
                groups.link(i, begin + np.flatnonzero(100 * shared >= percent * (size[i] + size[begin:] - shared)))
            yield _links(groups, rows["node"])

    return work


def _links(groups: Union, nodes: np.ndarray) -> pa.RecordBatch:
    a, b = groups.star(nodes)
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def find_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) its group of near copies.

    Texts are linked if their sets of lower-cased five-word shingles share at least ``percent`` of their
    union. Result: doc_id, n_shingles, component_id (least doc_id that links lead to, its own included) and
    kept (doc_id = component_id). Texts without words are linked with nothing. Rows with equal doc_id are
    judged each by its own text. A null doc_id is never the least unless its group has no other.
    """
    signed = checkpoint_table(sign(docs), "signatures")
    texts = signed.where("n_shingles > 0").groupBy("digest", "signature", "n_shingles").agg(F.min("doc_id").alias("least_id"))
    texts = checkpoint_table(texts.withColumn("node", F.monotonically_increasing_id()), "distinct-texts")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = chunk_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, VALUES))
            yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(batch.column("node").to_numpy(), keys.shape[1]))], ["key", "node"])

    keyed = texts.select("signature", "node").mapInArrow(spread, "key long, node long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    # Keys that gather the same texts are compared once.
    shared = shared.where("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key", "n")
    members = keyed.join(shared, "key").join(texts.select("node", "signature"), "node")
    met = in_block_pairs(members, "key", "node", F.ceil(F.col("n") / TEXTS_PER_BLOCK)).select("place", "key", "side", "node", "signature").mapInArrow(_meet, "a long, b long")
    groups = connected(met)

    held = groups.join(texts.drop("signature"), "node")
    sizes = held.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    asked = held.join(sizes, "component").select(F.col("least_id").alias("doc_id"), "node", "component", "digest", "total")
    asked = checkpoint_table(asked, "texts-to-compare")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, count = shingle_sets(part.column("text"))
                sets = [keys[end - n : end] for end, n in zip(np.cumsum(count), count, strict=True)]
                own = pa.array([digest_of(s) == d for s, d in zip(sets, part.column("digest").to_pylist(), strict=True)], pa.bool_())
                columns = [part.column("component"), part.column("node"), part.column("total"), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.record_batch(columns, ["component", "node", "total", "shingles"]).filter(own)

    candidates = mark_listed(docs.select("doc_id", "text"), "doc_id", asked.select("doc_id")).where("_listed").drop("_listed")
    found = candidates.join(asked.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id", "doc_id")
    sets = found.mapInArrow(full_sets, "component long, node long, total long, shingles binary")
    placed = in_block_pairs(sets, "component", "node", F.ceil(F.col("total") / SHINGLES_PER_BLOCK))
    links = placed.select("place", "component", "side", "node", "shingles").mapInArrow(_confirm(percent), "a long, b long")

    linked = texts.select("digest", "node", "least_id").join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = linked.join(least, "component").select("digest", "component_id")
    return (
        signed.join(named, "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
