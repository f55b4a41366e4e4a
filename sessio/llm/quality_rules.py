"""Quality rules as weak supervision: each rule votes good or bad or abstains, and the votes decide.

How far a rule can be trusted is not set by hand. Expectation-maximisation over the votes of all
documents estimates how often each rule gives each vote on good and on bad documents, and the quality
of a document is its posterior probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table
from .words import Words, find_words, mix, slices, span_hashes, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
LETTER = np.isin(np.arange(256) & 0xDF, list(range(ord("A"), ord("Z") + 1))) & (np.arange(256) < 128) | (np.arange(256) > 127)
MARKS = np.isin(np.arange(256), list(b"!?"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_marks", "n_lines", "n_bare_words")

#: Rules as (name, measure, bad from, good up to); between the two, and without a measure, the rule abstains.
RULES = (
    ("symbols", "n_symbols / n_words", 0.3, 0.03),
    ("repeated_words", "n_repeat_words / n_words", 0.5, 0.2),
    ("repeated_lines", "n_dup_lines / n_lines", 0.4, 0.1),
    ("capitals", "n_upper / nullif(n_letters, 0)", 0.5, 0.15),
    ("exclamations", "n_marks / n_words", 0.5, 0.1),
    ("other_characters", "1 - n_letters / word_chars", 0.25, 0.12),
    ("words_without_letters", "n_bare_words / n_words", 0.2, 0.1),
    ("word_length", "abs(word_chars / n_words - 5.5)", 5.0, 2.5),
)
#: Where the estimate starts: how often a rule votes bad, abstains and votes good on bad and on good
#: documents (most bad documents break only one rule), and the share of good documents.
FIRST_VOTES = ((0.3, 0.1, 0.6), (0.005, 0.095, 0.9))
FIRST_GOOD = 0.8
#: Weight of these first values in every later round, as a share of all documents. It keeps "bad" the
#: class in which rules fire, also where most bad documents break a single rule.
ANCHOR = 0.05
ROUNDS = 100


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text."""
    words = find_words(texts)
    data, bounds = words.data, words.bounds
    inside = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[bounds])
    spaces = np.concatenate([[0], np.cumsum(words.end - words.start)])
    word_bytes = np.diff(spaces[np.concatenate([[0], np.cumsum(words.count)])])
    letters = np.concatenate([[0], np.cumsum(LETTER[data])])
    bare = np.concatenate([[0], np.cumsum(letters[words.end] == letters[words.start])])
    later = inside((data & 0xC0) == 0x80)
    lines, again = _lines(words)
    return [
        words.count, word_bytes - later, inside(SYMBOLS[data]), again, _repeated(words),
        inside(UPPER[data]), inside(LETTER[data]) - later, inside(MARKS[data]), lines,
        np.diff(bare[np.concatenate([[0], np.cumsum(words.count)])]),
    ]


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of each text, lines that hold a word, and those among them equal to an earlier one."""
    data, bounds, n = words.data, words.bounds, len(words.count)
    breaks = np.flatnonzero(data == 0x0A)
    begin = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks + 1]))
    begin = begin[begin < len(data)]
    stop = np.append(begin, len(data))[1:]
    stop = np.where(data[stop - 1] == 0x0A, stop - 1, stop)
    held = np.searchsorted(words.start, stop) > np.searchsorted(words.start, begin)
    begin, stop = begin[held], stop[held]
    row = np.searchsorted(bounds, begin, "right") - 1
    key = mix(span_hashes(data, begin, stop) + row.astype(np.uint64))
    first = np.zeros(len(key), bool)
    first[np.unique(key, return_index=True)[1]] = True
    return np.bincount(row, minlength=n), np.bincount(row[~first], minlength=n)


def _repeated(words: Words) -> np.ndarray:
    """Of each text, words that stand in a run of three found at least twice in the text."""
    row, n = words.row, len(words.count)
    if len(row) < 3:
        return np.zeros(n, np.int64)
    key = windows(words.hash, 3) + row[:-2].astype(np.uint64)
    whole = np.flatnonzero(row[:-2] == row[2:])
    order = whole[np.argsort(key[whole], kind="stable")]
    same = key[order][1:] == key[order][:-1]
    twice, covered = np.zeros(len(order), bool), np.zeros(len(row), bool)
    twice[1:] |= same
    twice[:-1] |= same
    for k in range(3):
        covered[order[twice] + k] = True
    return np.bincount(row[covered], minlength=n)


def count_text(docs: DataFrame) -> DataFrame:
    """``docs`` with the COUNTS of its texts; columns of these names are replaced."""
    docs = docs.drop(*COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([*part.columns, *(pa.array(c, pa.int64()) for c in text_counts(part.column("text")))], [*part.schema.names, *COUNTS])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(count, columns + "".join(f", {c} long" for c in COUNTS))


def votes() -> Column:
    """The votes of all RULES as one number in base 3: bad 0, abstained 1, good 2."""
    vote = lambda rule: F.when(F.expr(rule[1]) >= rule[2], 0).when(F.expr(rule[1]) <= rule[3], 2).otherwise(1)
    return sum((vote(rule) * 3**k for k, rule in enumerate(RULES)), F.lit(0))


def estimate(seen: dict[int, int]) -> np.ndarray:
    """Posterior probability of good for every combination of votes, from how often each was seen."""
    patterns = np.arange(3 ** len(RULES))[:, None] // 3 ** np.arange(len(RULES)) % 3
    weight = np.array([seen.get(k, 0) for k in range(len(patterns))], float)
    first, total = np.array(FIRST_VOTES)[:, None, :].repeat(len(RULES), 1), max(weight.sum(), 1)
    chance, good = first, FIRST_GOOD
    for _ in range(ROUNDS):
        bad, fine = (np.log(chance[c, np.arange(len(RULES)), patterns]).sum(1) for c in (0, 1))
        posterior = 1 / (1 + np.exp(bad - fine) * (1 - good) / good)
        share = np.stack([1 - posterior, posterior]) * weight
        seen_votes = np.stack([share @ (patterns == v) for v in range(3)], axis=-1)
        chance = (seen_votes + ANCHOR * total * first) / (share.sum(1)[:, None, None] + ANCHOR * total)
        good = (share[1].sum() + ANCHOR * total * FIRST_GOOD) / ((1 + ANCHOR) * total)
    return posterior


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Return every row of ``docs`` (with a column text) with its counts, quality and verdict.

    Added columns: COUNTS, base_failed (under 50 words, or over half of them in repeated runs of three),
    quality (posterior probability of a good text) and kept (quality at least ``least`` and not
    base_failed). Columns of these names are replaced. Null and empty texts have no words and fail.
    """
    return judge_counts(count_text(docs.drop("base_failed", "quality", "kept")), least)


def judge_counts(counted: DataFrame, least: float = 0.5) -> DataFrame:
    """``judge_quality`` for rows that have their COUNTS already; they are read twice."""
    counted = counted.withColumn("_votes", F.when(F.col("n_words") > 0, votes()))
    seen = counted.where("n_words >= 50").groupBy("_votes").count().collect()
    quality = F.array(*[F.lit(float(p)) for p in estimate({row["_votes"]: row["count"] for row in seen})])
    return (
        counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("quality", F.coalesce(F.get(quality, F.col("_votes")), F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
        .drop("_votes")
    )


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    counted = count_text(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return judge_counts(checkpoint_table(counted.drop("text"), "text-counts"))
