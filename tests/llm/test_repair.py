"""The cheapest repair of conversations against a plain search, and the turns that it leaves."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessio.llm import repair

#: Initials that can come after each one; a conversation is empty or ends with an answer.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(symbols):
    """Cheapest edits by trying everything, for each number of turns done and last initial."""
    found = {}

    def best(i, last, inserted=0):
        key = i, last, inserted
        if key not in found:
            ways = [(0, "")] if i == len(symbols) and last in ("", "a") else []
            if inserted < 3:
                cost, rest = best(i, FOLLOWS[last][-1], inserted + 1)
                ways += [(5 + cost, "I" + rest)]
            if i < len(symbols):
                symbol, more = symbols[i].lower(), 5 * symbols[i].isupper()
                cost, rest = best(i + 1, last)
                ways += [(2 + cost, "D" + rest)]
                for role in FOLLOWS[last] if symbol != "-" else "":
                    cost, rest = best(i + 1, role)
                    ways += [(more + cost, "K" + rest)] if role == symbol else []
                    ways += [(1 + more + cost, "R" + rest)] if role != "s" else []
            found[key] = min(ways, default=(10**6, ""))
        return found[key]

    return best(0, "")


@given(st.lists(st.tuples(st.sampled_from("-suaoSUAO"), st.integers(1, 7)), max_size=5))
@settings(max_examples=300, deadline=None)
def test_edits_are_the_cheapest(runs):
    symbols = "".join(symbol * n for symbol, n in runs)
    assert repair.cheapest_edits(symbols) == plain_repair(symbols)


def test_long_runs_take_few_steps():
    cost, audit = repair.cheapest_edits("u" * 1_000_001)
    assert cost == 500_000 + 2 and len(audit) == 1_000_001 and audit.count("R") == 500_000


def test_faults_repairs_and_odd_rows(spark):
    # Turns made up for this test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", " \n"), (1, 6, "tool", "Done."),
        (2, None, None, None), (3, 2, "user", "Why?"), (3, 1, "system", "Be kind."), (3, None, "user", "and then"), (None, 1, "assistant", "So."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("copy", F.lit("clashing name"))
    plans = repair.plan_repairs(frame).cache()
    assert {tuple(r) for r in plans.collect()} == {
        (1, 3, 1, 1, 0, 2, 6, "KKDDD"), (2, 0, 1, 0, 0, 0, 2, "D"), (3, 0, 0, 0, 1, 1, 4, "DRR"), (None, 0, 0, 0, 0, 0, 2, "D"),
    }
    turns = repair.repair_turns(frame, plans)
    left = {}
    for row in turns.collect():
        left.setdefault(row["conv_id"], []).append((row["place"], row["role"], row["text"]))
    assert left == {1: [(0, "user", "Hi."), (1, "assistant", "Hello!")], 3: [(0, "user", "Be kind."), (1, "assistant", "Why?")]}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.digest_turns(turns).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()
    assert repair.plan_repairs(frame.limit(0)).count() == repair.repair_turns(frame.limit(0), plans.limit(0)).count() == 0
