"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from sessio.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words):
    count = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in count if one_edit(v, w)] for w in count}
    best = {w: min(own, key=lambda v: (-count[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if count[v] >= 2 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


@pytest.fixture(scope="module")
def words():
    """Random words of few letters, so that many are near each other, and odd ones."""
    chance = np.random.default_rng(5)
    made = ["".join(chance.choice(list("abcé"), chance.integers(4, 9))) for _ in range(300)]
    long = "x" * 5000
    rows = [w for w in made for _ in range(int(chance.integers(1, 40)))]
    return rows + [None, "", "ÿÿÿÿÿ"] * 3 + [long] * 9 + [long + "y"] * 4 + [long[1:] + "z"] * 3 + ["steps" + "s" * k for k in range(6) for _ in range(3 * 2**k)]


@pytest.mark.parametrize(("cell", "leaf", "sampled"), [(4000, 200, 200_000), (20, 5, 200_000), (20, 5, 30)])
def test_variants_match_all_pairs(spark, words, monkeypatch, cell, leaf, sampled):
    monkeypatch.setattr(spelling, "WORDS_PER_CELL", cell)
    monkeypatch.setattr(spelling, "WORDS_PER_LEAF", leaf)
    monkeypatch.setattr(spelling, "MOST_SAMPLED", sampled)
    found = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = plain_variants(words)
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 100
    assert len({root for _, _, root, *_ in expected if root.startswith("steps")}) == 1


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Élan vital_x9y"), (2, None), (3, ""), (3, "日本 a")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, w) for w in ("don", "t", "stop", "Élan", "vital", "x", "y")] + [(3, "a")]
    assert spelling.group_variants(spelling.letter_runs(docs)).count() == 0
