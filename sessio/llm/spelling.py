"""Group spelling variants: frequent words one edit apart, with the most frequent form of each.

One inserted, deleted or replaced letter changes a word's letter counts by two at most, so near words lie close
together in the space of letter counts. For each length, a k-d tree over a bounded sample of the words cuts that
space into cells of a few thousand words. Each word goes to its own cell and, as a query, to those of its own
length and of one letter more or less that its neighbours can be in. Within a cell, another k-d tree finds the
candidates, whose letters are then compared in order. Cells return a count and the best form for each query,
never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table
from .groups import runs

LETTERS = r"[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Columns of a letter-count vector: one for each of a to z, and six for all other letters.
WIDTH = 32
COLUMN = np.array([b - 97 if 97 <= b < 123 else 26 + b % 6 for b in range(256)])
#: Words that the cells are fitted on, about and at most, words of a cell, and of a leaf inside it.
MOST_SAMPLED, WORDS_PER_CELL, WORDS_PER_LEAF = 200_000, 4_000, 200
#: Numbers compared at a time.
BLOCK = 4 << 20
#: By letters that a neighbour has more: how many of its counts can be higher and how many lower.
REACH = {0: (1, 1), 1: (1, 0), -1: (0, 1)}


@dataclass
class Node:
    """A box of letter-count vectors; ``rows`` are those of a leaf, and ``number`` tells leaves apart."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    number: int = 0
    column: int = -1
    cut: int = 0
    halves: tuple[Node, ...] = ()


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has each letter, in WIDTH columns; letters that share one are added up."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    cell = np.repeat(np.arange(len(words)) * WIDTH, size) + COLUMN[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(cell, minlength=len(words) * WIDTH).reshape(-1, WIDTH)
    return np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16)


def build(vectors: np.ndarray, most: int) -> Node:
    """K-d tree whose leaves hold ``most`` vectors, or more where they are equal. Outer boxes have no end."""
    far = np.iinfo(np.int16).max
    root = Node(np.full(vectors.shape[1], -far, np.int16), np.full(vectors.shape[1], far, np.int16), np.arange(len(vectors)))
    waiting, leaves = [root], 0
    while waiting:
        node = waiting.pop()
        own = vectors[node.rows]
        if len(own) > most:
            # The cut nearest to the middle, of all columns.
            middle = np.sort(own, axis=0)[(len(own) - 1) // 2]
            cuts = np.stack([middle - 1, middle])
            share = np.abs((own[None] <= cuts[:, None]).mean(1) - 0.5)
            side, column = np.unravel_index(share.argmin(), share.shape)
            if share[side, column] < 0.5:
                node.column, node.cut = int(column), int(cuts[side, column])
                below = own[:, column] <= node.cut
                high, low = node.high.copy(), node.low.copy()
                high[column], low[column] = node.cut, node.cut + 1
                node.halves = Node(node.low, high, node.rows[below]), Node(low, node.high, node.rows[~below])
                waiting += node.halves
                continue
        node.number = leaves
        leaves += 1
    return root


def touched(root: Node, vectors: np.ndarray, up: int, down: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves that some vectors reach by ``up`` steps to higher counts and ``down`` to lower ones, with those vectors' rows."""
    waiting = [(root, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        own = vectors[rows]
        above, below = np.maximum(node.low, own) - own, own - np.minimum(node.high, own)
        rows = rows[(above.sum(1, dtype=np.int32) <= up) & (below.sum(1, dtype=np.int32) <= down)]
        if len(rows) and node.halves:
            waiting += [(half, rows) for half in node.halves]
        elif len(rows):
            yield node, rows


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of rows, letters of equally long words or of words one letter apart, differs by one edit."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= short.shape[1]


def by_length(words: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the places of its words, their letter counts and their letters."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    found = {}
    for length in np.unique(size).tolist():
        at = np.flatnonzero(size == length)
        own = [words[i] for i in at]
        found[length] = at, letter_counts(own), np.frombuffer(b"".join(own), np.uint8).reshape(-1, length)
    return found


def near_pairs(words: list[bytes], queries: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``queries`` and ``words`` of all pairs that are one edit apart, a few at a time."""
    asked = by_length(queries)
    for length, (at, counts, letters) in by_length(words).items():
        tree = build(counts, WORDS_PER_LEAF)
        exact = np.float32 if length < 2000 else np.float64
        for more, (up, down) in REACH.items():
            if length - more not in asked:
                continue
            q_at, q_counts, q_letters = asked[length - more]
            for leaf, rows in touched(tree, q_counts, up, down):
                own = counts[leaf.rows].astype(exact)
                step = max(1, BLOCK // (len(own) * max(1, length // 100)))
                for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                    # Of counts that differ by one at most, the squared distance is the sum of differences.
                    q = q_counts[part].astype(exact)
                    apart = (q * q).sum(1)[:, None] + (own * own).sum(1) - 2 * (q @ own.T)
                    i, j = np.nonzero(apart <= up + down)
                    i, j = part[i], leaf.rows[j]
                    found = one_edit(*((q_letters[i], letters[j]) if more >= 0 else (letters[j], q_letters[i])))
                    yield q_at[i[found]], at[j[found]]


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word of every run of letters (A to Z and U+00C0 to U+00FF) in ``docs``; A-Z becomes a-z.

    Whole texts are read and each run is a row; null and empty texts have none.
    """
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))


def group_variants(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The spelling variants among ``words`` (word: one row for each time that a word is used).

    Words need ``least_length`` letters and ``least_count`` uses. Result, one row for each: word, form (the word
    one edit away with most uses, of equals the first by code point, if it has twice the uses of this word),
    root (the last form that forms lead to, or the word itself), n (uses), n_near (words one edit away) and
    form_n. Null words are left out. Letters must be below U+0100. No rows give no rows.
    """
    used = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    used = checkpoint_table(used, "frequent-words")
    total = used.count()
    share = min(1.0, MOST_SAMPLED / max(1, total))
    sample = used.select("word").where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()["word"]
    most = max(1, WORDS_PER_CELL * len(sample) // max(1, total))
    cells = {length: build(counts, most) for length, (_, counts, _) in by_length([word.encode("latin-1") for word in sample]).items()}
    unseen = build(np.empty((0, WIDTH), np.int16), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every word in its own cell, and as a query in each cell that can hold a neighbour."""
        for batch in batches:
            for length, (at, counts, _) in by_length([word.encode("latin-1") for word in batch.column("word").to_pylist()]).items():
                for asks, more, reach in ((False, 0, (0, 0)), *((True, more, reach) for more, reach in REACH.items())):
                    for leaf, rows in touched(cells.get(length + more, unseen), counts, *reach):
                        part = batch.take(pa.array(at[rows]))
                        cell = np.full(len(rows), ((length + more) << 32) + leaf.number)
                        yield pa.record_batch([*part.columns, pa.array(cell), pa.array(np.full(len(rows), asks))], ["word", "n", "cell", "asks"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "cell"):
            asks, n = rows["asks"].astype(bool), rows["n"]
            texts = np.array([word.encode("latin-1") for word in rows["word"]], object)
            held, held_n, queries = texts[~asks], n[~asks], texts[asks]
            order = np.lexsort((held.astype("S"), -held_n)) if len(held) else np.empty(0, np.int64)
            held, held_n = held[order], held_n[order]
            near, best = np.zeros(len(queries), np.int64), np.full(len(queries), len(held))
            for i, j in near_pairs(held.tolist(), queries.tolist()):
                np.add.at(near, i, 1)
                np.minimum.at(best, i, j)
            some = np.flatnonzero(near)
            form = [held[j].decode("latin-1") for j in best[some]]
            yield pa.record_batch([pa.array(rows["word"][asks][some], pa.string()), pa.array(near[some]), pa.array(held_n[best[some]]), pa.array(form, pa.string())], ["word", "near", "form_n", "form"])

    dealt = used.mapInArrow(deal, "word string, n long, cell long, asks boolean")
    found = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    enough = -F.col("best.less") >= 2 * F.col("n")
    rated = checkpoint_table(used.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, -F.col("best.less")).alias("form_n")), "word-forms")
    return rated.join(_roots(rated), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(rated: DataFrame) -> DataFrame:
    """word and root for words with a form. Each round doubles the steps; uses double with every form, so rounds are few."""
    steps = rated.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = checkpoint_table(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not steps.where("moved").limit(1).count():
            return steps.drop("moved")
        steps = steps.drop("moved")
