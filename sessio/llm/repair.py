"""Repair the turn structure of conversations at the least cost, with a record of every edit.

A sound conversation has an optional system turn and then user and assistant turns in alternation, or no turn
at all. Each turn becomes one symbol of its role and fault. Equal symbols that follow each other form a run.
Going backwards, a run of any length is passed with binary powers of its min-plus transition matrix; going
forwards, the cheapest edits are unrolled from the costs that remain.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SPACES = "\t\n\x0b\f\r "
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

#: What a repaired conversation ends with so far: nothing, a system turn, a question or an answer.
NOTHING, OPENED, ASKED, ANSWERED = range(4)
STATES = range(4)
#: After a user or assistant turn in its place.
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
#: Where a turn can stay as it is: by initial of its role, the state before it and after it.
KEPT = {"s": {NOTHING: OPENED}, "u": {NOTHING: ASKED, OPENED: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
#: Cost of the turns that are missing at the end.
AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def symbol_of(initial: str, fault: str) -> str:
    """One character for a turn: - if it has to go, else its role's initial, in capitals if it is cut off."""
    if fault in ("blank", "duplicate"):
        return "-"
    symbol = initial if initial in KEPT else "o"
    return symbol.upper() if fault == "truncated" else symbol


@lru_cache(None)
def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Ways past a turn, by initial: (initial, cost, state after it)."""
    found = [("D", DELETE, state)]
    if symbol != "-":
        more = CUT_OFF if symbol.isupper() else 0
        if state in KEPT.get(symbol.lower(), {}):
            found.append(("K", KEEP + more, KEPT[symbol.lower()][state]))
        found.append(("R", REROLE + more, NEXT[state]))
    return found


@lru_cache(None)
def transition(symbol: str, power: int) -> tuple[Costs, ...]:
    """Least cost from each state to each over 2 ** ``power`` turns of one symbol, turns put in before them included."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in STATES) for j in STATES) for i in STATES)
    rows = []
    for state in STATES:
        costs, inserted = [10**9] * 4, 0
        for _ in STATES:
            for _, cost, after in edits(symbol, state):
                costs[after] = min(costs[after], inserted + cost)
            state, inserted = NEXT[state], inserted + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


@lru_cache(1 << 16)
def before(symbol: str, n: int, after: Costs) -> tuple[Costs, int]:
    """Costs left in each state before a run, from those after it: differences to the least, and the least."""
    for power in range(n.bit_length()):
        if n >> power & 1:
            after = tuple(min(cost + left for cost, left in zip(row, after)) for row in transition(symbol, power))
    least = min(after)
    return tuple(cost - least for cost in after), least


@lru_cache(1 << 12)
def unroll(symbol: str, n: int, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits through a run and the state they lead to; of equally cheap ones the least text."""
    if n > 1:
        half = 1 << (n - 1).bit_length() - 1
        first, state = unroll(symbol, half, before(symbol, n - half, after)[0], state)
        second, state = unroll(symbol, n - half, after, state)
        return first + second, state
    left, shift = before(symbol, 1, after)
    letters = ""
    while True:
        ways = [(letter, cost + after[then] - shift, then) for letter, cost, then in edits(symbol, state)]
        ways.append(("I", INSERT + left[NEXT[state]], NEXT[state]))
        letter, _, then = min(way for way in ways if way[1] == left[state])
        letters, state = letters + letter, then
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """Cost and initials of the edits that make a conversation sound: Delete, Insert, Keep and Rerole."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    after, total, costs = AT_END, 0, []
    for symbol, n in reversed(runs):
        costs.append(after)
        after, least = before(symbol, n, after)
        total += least
    state, parts = NOTHING, []
    total += after[NOTHING]
    for symbol, n in runs:
        part, state = unroll(symbol, n, costs.pop(), state)
        parts.append(part)
    while AT_END[state]:
        parts.append("I")
        state = NEXT[state]
    return total, "".join(parts)


def repaired(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that the edits leave."""
    state, turns = NOTHING, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = KEPT[role[:1]][state] if edit == "K" else NEXT[state]
        yield role if edit == "K" else "user" if state == ASKED else "assistant", text


def _turns(rows: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return rows.select("conv_id", "turn", role, text).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _per_conversation(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str, most: int = 4 << 20) -> DataFrame:
    """What ``work`` makes of each conversation's rows, with its conv_id; ``columns`` ends with a text.

    Rows of a conversation follow each other. They are read and returned in batches of bounded size.
    """
    columns = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}"
    schema = to_arrow_schema(DataType.fromDDL(columns))

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        given = (row for part in batches for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        for conv_id, own in groupby(given, itemgetter(0)):
            for row in work(own):
                found.append((conv_id, *row))
                size += len(row[-1])
                if len(found) == 1000 or size > most:
                    yield batch(found)
                    found, size = [], 0
        if found:
            yield batch(found)

    return rows.mapInArrow(apply, columns)


def _plan(turns: Iterator[tuple]) -> Iterator[tuple]:
    symbols, counts = bytearray(), Counter()
    first = last = before_it = None
    for _, turn, initial, fault in turns:
        symbols += symbol_of(initial, fault).encode()
        counts[fault] += 1
        counts["illegal"] += before_it is not None and before_it + initial not in ("su", "ua", "au")
        counts["numbers"] += turn is not None and turn != last
        before_it, last = initial, turn
        first = turn if first is None else first
    gaps = last - first + 1 - counts["numbers"] if first is not None else 0
    yield gaps, *(counts[name] for name in ("blank", "duplicate", "truncated", "illegal")), *cheapest_edits(map(chr, symbols))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """For every conversation in ``rows`` (conv_id, turn, role, text) its faults and the cheapest repair.

    Result: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated
    (turns by first fault: no text, role and text of an earlier turn, no full stop or other end mark), illegal
    (neighbours that may not follow each other), cost and audit (the edits' initials in order).

    Deleting a turn costs 2, a new role 1, an empty turn put in 5, and a truncated turn that stays 5; blank and
    duplicate turns have to go. Null roles and texts count as empty. Turns without a number come first and
    leave no gap. Repeated rows are duplicates. Other columns are ignored. No rows give no rows. Only digests
    of texts are sent around; a task holds one byte for each turn of a conversation, and its audit.
    """
    solid = F.rtrim("text", F.lit(SPACES))
    fault = F.when(solid == "", "blank").when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("sound")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    marked = _turns(rows).select("conv_id", "turn", "role", "digest", fault.alias("fault")).withColumn("copy", F.row_number().over(same))
    marked = marked.withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest", "copy")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _per_conversation(ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"), _plan, counts)


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    audit = next(rows)[-1]
    for place, turn in enumerate(repaired(audit, (row[-2:] for row in rows))):
        yield place, *turn


def repair_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the repairs that ``plan_repairs`` found for ``rows``.

    Result: conv_id, place (from 0), role and text, each conversation as a whole and in order. Conversations
    with nothing left have no rows. A conversation passes through one task, turn by turn.
    """
    turns = _turns(rows).withColumn("is_turn", F.lit(True))
    first = plans.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"), F.lit(False).alias("is_turn"))
    ordered = turns.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")
    return _per_conversation(ordered.select("conv_id", "role", "text"), _apply, "place long, role string, text string")


def _digest(turns: Iterator[tuple]) -> Iterator[tuple]:
    digest, between = hashlib.sha256(), ""
    for _, _, role, text in turns:
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    yield (digest.hexdigest(),)


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the result of ``repair_turns`` in its order."""
    return _per_conversation(turns, _digest, "repaired_sha256 string")
