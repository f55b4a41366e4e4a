"""Helpers for work on groups of rows: bounded blocks of a group, runs of rows in a task, linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table

#: Bits that note which values are listed. At 64 bits a row, the table of them never has over 2**20 rows.
BITS = 1 << 26


def mark_listed(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """``rows`` with ``_listed``: false only where the value of ``column`` is surely not in ``listed``.

    ``listed`` has one column of the same type. Each of its values sets one of a fixed number of bits, which are
    broadcast, so ``rows`` isn't shuffled. Some other values have the same bits, more of them the longer the
    list, so a join of the marked rows must follow.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITS))
    bits = listed.select(F.pmod(F.xxhash64(listed.columns[0]), F.lit(BITS)).alias("place"))
    bits = bits.groupBy(F.floor(F.col("place") / 64).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("place", F.lit(64)).cast("int"))).alias("_bits")
    )
    marked = rows.join(F.broadcast(bits), F.floor(place / 64) == F.col("_word"), "left")
    return marked.select(*rows.columns, F.coalesce(F.getbit("_bits", F.pmod(place, F.lit(64)).cast("int")) == 1, F.lit(False)).alias("_listed"))


def without(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """``rows`` whose value of ``column`` isn't in ``listed``; null counts as a value. Few other rows are shuffled."""
    marked = mark_listed(rows, column, listed)
    unsure = marked.where("_listed").join(listed.toDF("_value"), F.col(column).eqNullSafe(F.col("_value")), "left_anti")
    return marked.where("not _listed").union(unsure).drop("_listed")


def in_block_pairs(members: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal the members of each group into ``blocks`` blocks and send every pair of blocks to one place.

    A group of one block goes to one place as a whole. Of more blocks, each member goes to as many places
    as there are blocks, so any two members meet once and no place holds more than two blocks. Adds
    ``place`` and ``side`` (0, or 1 for the second of two blocks). In their task, rows are sorted by place,
    ``group`` and side.
    """
    own = F.pmod(F.xxhash64(member), F.greatest(blocks, F.lit(1)).cast("long"))
    pair = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)).cast("long") - 1), lambda b: F.struct(F.least("_own", b).alias("i"), F.greatest("_own", b).alias("j"), (F.col("_own") > b).cast("int").alias("side"))))
    placed = members.withColumn("_own", own).withColumn("_pair", pair)
    placed = placed.withColumns({"place": F.struct(group, "_pair.i", "_pair.j"), "side": F.col("_pair.side")}).drop("_own", "_pair")
    return placed.withColumn("place", F.xxhash64("place")).repartition(F.col("place")).sortWithinPartitions("place", group, "side")


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[dict[str, np.ndarray]]:
    """Rows that follow each other with equal ``keys``, as arrays by column."""
    kept: dict[str, np.ndarray] = {}
    for batch in batches:
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        rows = {name: np.concatenate([kept[name], new[name]]) for name in new} if kept else new
        n = len(rows[keys[0]])
        if not n:
            continue
        changed = np.zeros(n - 1, bool)
        for key in keys:
            changed |= rows[key][1:] != rows[key][:-1]
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for first, last in zip(bounds, bounds[1:], strict=False):
            yield {name: values[first:last] for name, values in rows.items()}
        kept = {name: values[bounds[-1] :] for name, values in rows.items()}
    if kept:
        yield kept


class Union:
    """Groups of linked places 0 to n - 1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, i: int, others: np.ndarray) -> None:
        i = self.find(i)
        for j in others.tolist():
            j = self.find(j)
            if i != j:
                i, j = min(i, j), max(i, j)
                self.parent[j] = i

    def star(self, names: np.ndarray) -> tuple[list, list]:
        """One link from every place to the first of its group, by name."""
        roots = [self.find(i) for i in range(len(names))]
        linked = [i for i, root in enumerate(roots) if root != i]
        return names[linked].tolist(), names[[roots[i] for i in linked]].tolist()


def connected(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (a, b: long) the least node it is connected to: node, component.

    Each round points neighbours at the least node near them, so the number of rounds grows with the
    logarithm of the longest chain. A round is a written table, and so are the least neighbours, which lets
    Spark split the links of a node with very many. ``links`` is computed once, since a second time it may join
    the same nodes by other links, and a mix of both can leave a group in pieces. No links give no rows.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = checkpoint_table(pairs, "links")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = checkpoint_table(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
        upper = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = checkpoint_table(upper.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        lower = upper.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = checkpoint_table(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
