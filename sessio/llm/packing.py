"""Pack documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for a packing, so the plan is made from that
histogram: at most as many entries as a sequence has tokens, however large the corpus. Pieces over a
third of a sequence are matched greedily, two at most in one; shorter ones go to the tightest gap.
Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import json
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table
from .words import find_words, slices

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII; a text that has it is encoded as a whole.
OTHER_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
END_OF_DOCUMENT = 0
#: A text with more white space than this in a row is left to the full tokenizer; the quick one runs out of stack.
LONGEST_GAP = 10_000
#: Bytes of text encoded at a time. The arrays for it take some forty times as much memory.
PART = 1 << 20
#: Pieces of one length that are ranked in one task.
ROWS_PER_RANGE = 5_000
PIECE = "piece int, start long, length long, ids_crc32 long"


@lru_cache(1)
def encoder(path: str) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """Encoder for a file of byte-level BPE ranks, and the bytes of each token; strings of added tokens are ordinary text."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy, sizes


def definition(path: str) -> str:
    """The tokenizer's JSON file, beside its file of ranks."""
    return f"{os.path.splitext(path)[0]}.json"


@lru_cache(1)
def added_tokens(path: str) -> list[bytes]:
    """Strings that are one token each without being in the file of ranks, such as an end-of-text mark."""
    with open(definition(path), "rb") as file:
        return [token["content"].encode() for token in json.load(file)["added_tokens"]]


@lru_cache(1)
def full_tokenizer(path: str) -> Tokenizer:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(definition(path))


def encode_texts(texts: pa.Array, ranks: str) -> Iterator[np.ndarray]:
    """Token ids of each text.

    A word with the white space before it has the same tokens wherever it stands, so each distinct one
    is encoded once, those after a single space all in one go. A text that contains an added token or very long white space is left to the full tokenizer.
    """
    encode, token_bytes = encoder(ranks)
    words = find_words(texts)
    data, bounds, row = words.data, words.bounds, words.row
    first = np.concatenate([[0], np.cumsum(words.count)])
    begin = np.concatenate([[0], words.end[:-1]]) if len(words.end) else words.end
    begin = np.where(np.isin(np.arange(len(row)), first[:-1]), bounds[row], begin)
    gap = words.start - begin
    single = (gap == 1) & (data[begin] == 0x20) if len(begin) else gap == 1
    kind = np.where(gap == 0, np.uint64(1), np.where(single, np.uint64(2), np.uint64(3)))
    plain = np.flatnonzero(kind < 3)
    _, one, which = np.unique(words.hash[plain] ^ (kind[plain] << np.uint64(62)), return_index=True, return_inverse=True)
    whole = data.tobytes()
    added = [token for token in added_tokens(ranks) if token in whole]
    tail = bounds[1:] - np.where(words.count > 0, np.append(words.end, 0)[first[1:] - 1], bounds[:-1])
    wide = tail > LONGEST_GAP
    wide[row[gap > LONGEST_GAP]] = True
    others = np.flatnonzero((kind == 3) & ~wide[row])
    # A space always begins a new token, so the ids of joined words are told apart by their bytes.
    spaced = kind[plain[one]] == 2
    joined, alone = plain[one[spaced]], np.concatenate([plain[one[~spaced]], others])
    known = encode(b"".join([whole[a:b] for a, b in zip(begin[joined].tolist(), words.end[joined].tolist(), strict=True)]).decode())
    ends = np.searchsorted(np.cumsum(token_bytes[known]), np.cumsum(words.end[joined] - begin[joined])) + 1
    others_known = [encode(whole[begin[i] : words.end[i]].decode()) for i in alone]
    size = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, others_known), np.int64, len(alone))])
    flat, at = np.concatenate([known, *others_known]), np.cumsum(size) - size
    number = np.empty(len(one), np.int64)
    number[spaced], number[~spaced] = np.arange(len(joined)), len(joined) + np.arange(len(one) - len(joined))
    entry = np.zeros(len(row), np.int64)
    entry[plain], entry[others] = number[which], len(one) + np.arange(len(others))
    for k in range(len(texts)):
        text = whole[bounds[k] : bounds[k + 1]]
        mine = entry[first[k] : first[k + 1]]
        if wide[k] or any(token in text for token in added):
            yield np.array(full_tokenizer(ranks).encode(text.decode(), add_special_tokens=False).ids, np.uint32)
            continue
        if not text.isascii() and OTHER_SPACE.search(text.decode()):
            yield encode(text.decode())
            continue
        n = size[mine]
        ids = flat[np.repeat(at[mine] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]
        rest = whole[words.end[first[k + 1] - 1] if len(mine) else bounds[k] : bounds[k + 1]]
        yield np.concatenate([ids, encode(rest.decode())]) if rest else ids


def cut_documents(docs: DataFrame, ranks: str, capacity: int = 2048, keep_ids: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token pieces of every document: its ids and one end mark, cut where they exceed ``capacity``.

    All pieces of a document but the first are full. ``ranks`` is the file of BPE ranks, beside the
    tokenizer's JSON file of the same name; every executor can open both. Result: doc_id, piece, start (ids of the document before it), length, ids_crc32
    (of its ids as little-endian 32-bit numbers) and with ``keep_ids`` also ids. An empty or null text
    is an end mark alone; repeated rows are cut each for itself. Columns in ``keep`` are repeated for every piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=PART):
                rows, source = [], []
                for place, (doc_id, ids) in enumerate(zip(part.column("doc_id").to_pylist(), encode_texts(part.column("text"), ranks), strict=True)):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    start = 0
                    for piece in range(math.ceil(len(ids) / capacity)):
                        end = start + ((len(ids) - 1) % capacity + 1 if not piece else capacity)
                        own = ids[start:end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(own.tobytes()), *([own] if keep_ids else [])))
                        source.append(place)
                        start = end
                columns = list(zip(*rows, strict=True))
                kinds = [part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                found = [pa.array(c, t) for c, t in zip(columns, kinds, strict=False)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(found)]
                yield pa.record_batch([*found, *(part.column(name).take(pa.array(source)) for name in keep)], [*names, *keep])

    kind = docs.schema["doc_id"].dataType.simpleString()
    kept = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select("doc_id", "text", *keep).mapInArrow(cut, f"doc_id {kind}, {PIECE}" + ", ids array<int>" * keep_ids + kept)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for so many pieces of each length: rows of (length, first rank, first sequence, offset).

    From its first rank on, the pieces of a length take one sequence after the other at that offset,
    until the next row of the length.
    """
    left, rank, places, opened = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        places.append((length, rank[length], sequence, offset))
        rank[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                bisect.insort(open_gaps, gap)
                gaps[gap] = []
            gaps[gap].append((sequence, n))

    large = sorted(length for length in counts if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            k = bisect.bisect_right(large, min(length, capacity - length)) - 1
            while k >= 0 and left[large[k]] <= (large[k] == length):
                k -= 1
            other = large[k] if k >= 0 else 0
            n = left[length] if not other else left[length] // 2 if other == length else min(left[length], left[other])
            place(length, n, opened, 0)
            if other:
                place(other, n, opened, length)
            leave(capacity - length - other, opened, n)
            opened += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            k = bisect.bisect_left(open_gaps, length)
            if k == len(open_gaps):
                n = math.ceil(left[length] / (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = open_gaps[k]
            sequence, there = gaps[gap].pop()
            n = min(there, left[length])
            if there > n:
                gaps[gap].append((sequence + n, there - n))
            elif not gaps[gap]:
                del gaps[gap], open_gaps[k]
            place(length, n, sequence, capacity - gap)
            leave(gap - length, sequence, n)
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def sequences_in(plan: np.ndarray, counts: dict[int, int]) -> int:
    """How many sequences a plan for ``counts`` fills."""
    last = np.append(plan[1:, 0] != plan[:-1, 0], True)
    end = np.where(last, [counts[length] for length in plan[:, 0].tolist()], np.append(plan[1:, 1], 0))
    return int((plan[:, 2] + end - plan[:, 1]).max(initial=0))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, stretch: str | None = None) -> DataFrame:
    """Add sequence_id and offset to every piece; offsets of a sequence have no gaps.

    ``pieces`` is read three times and should be a written table. It has doc_id, piece and length (1
    to ``capacity``). ``stretch`` names a column of small whole numbers: only pieces of one stretch share a
    sequence, and sequences are numbered in the order of stretches. Columns sequence_id and offset are replaced. No pieces
    give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = (F.col(stretch) if stretch else F.lit(0)).cast("long")
    slot = group * (capacity + 1) + F.col("length")
    counts: dict[int, dict[int, int]] = {}
    # At most one row for each length of a stretch.
    for row in pieces.groupBy(group.alias("_stretch"), "length").count().collect():
        counts.setdefault(row["_stretch"], {})[row["length"]] = row["count"]
    plans, opened = [np.empty((0, 4), np.int64)], 0
    for number in sorted(counts):
        part = plan_sequences(counts[number], capacity)
        plans.append(part + np.array([number * (capacity + 1), 0, opened, 0]))
        opened += sequences_in(part, counts[number])
    plan = np.concatenate(plans)
    salted = pieces.withColumns({"_slot": slot, "_order": F.xxhash64("doc_id", "piece")})
    total = pieces.sparkSession.createDataFrame([(s * (capacity + 1) + length, n // ROWS_PER_RANGE + 1) for s, own in counts.items() for length, n in own.items()], "_slot long, _ranges long")
    salted = salted.join(F.broadcast(total), "_slot").withColumn("_range", F.pmod("_order", "_ranges"))
    earlier = Window.partitionBy("_slot").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = salted.groupBy("_slot", "_range").count().select("_slot", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_slot", "_range").orderBy("_order", "doc_id", "piece")
    ranked = salted.join(before, ["_slot", "_range"]).withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1)
    keys, names = (plan[:, 0] << 40) + plan[:, 1], pieces.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            row = plan[np.searchsorted(keys, (batch.column("_slot").to_numpy() << 40) + rank, "right") - 1]
            kept = batch.select(names)
            yield pa.record_batch([*kept.columns, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], [*kept.schema.names, "sequence_id", "offset"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, "_slot", "_rank").mapInArrow(find, f"{columns}, sequence_id long, offset long")


def pack(docs: DataFrame, ranks: str | None = None, capacity: int = 2048, stretch: str | None = None) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and pack them; the default ranks are in TOKENIZER_DIR.

    With ``stretch``, a column of small whole numbers, sequences follow its order.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    keep = (stretch,) if stretch else ()
    return pack_pieces(checkpoint_table(cut_documents(docs, ranks, capacity, keep=keep), "token-pieces"), capacity, stretch)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
