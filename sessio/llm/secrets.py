"""Find credentials in texts: fixed patterns, and a small character network for what they don't describe.

The patterns find assignments to names like password or token, access keys and long hexadecimal runs.
Every other long token is a candidate. A convolutional network reads its characters and
those around it, a long one in several views of which the highest score counts. It learns from all findings, labelled by the patterns: their matches are
secrets, other candidates are not. A match is shown without the name it is assigned to, in the place of an
ordinary token, so that the network has to know a secret by its own characters. Its threshold has to find the
wanted share of all secrets kept out of training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMES = ("passw", "secret", "token", "api")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "network")

#: Characters that the network sees before, in and after a candidate; shorter parts are padded.
BEFORE, INSIDE, AFTER = 16, 40, 8
#: Findings that all secrets weigh as much as at most in learning, and so all others, half of it for those with digits;
#: and the share of held-out secrets that the threshold has to find.
MOST_FINDINGS, RECALL = 6000, 0.98
WIDTH, FILTERS, EPOCHS, RATE = 5, 16, 6, 0.01
#: Findings that make another learner worthwhile, learners at most, and steps that each takes in a round if it has enough findings.
LESSON, MOST_LEARNERS, STEPS = 100_000, 64, 150

Span = tuple[str, int, int]


def find_patterns(text: str) -> tuple[list[Span], list[Span]]:
    """Matches of the fixed patterns by place, and candidates for the network that overlap none."""
    found, others = [], []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for token in TOKEN.finditer(text):
        start, end = token.span()
        found += [("access", *m.span()) for m in ACCESS.finditer(text, start, end)]
        found += [("hex", *m.span()) for m in HEX.finditer(text, start, end)] if end - start >= 16 else []
        others.append(("network", start, end))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return found, [s for s in others if not any(a < s[2] and s[1] < b for _, a, b in found)] if found else others


def view(text: str, start: int, end: int) -> str:
    """The first characters of a token and its surroundings at fixed places, as the network reads them."""
    end = min(end, start + INSIDE)
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start:end].ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")


def views(text: str, start: int, end: int) -> list[str]:
    """Views over the whole length of a token; each shows also some characters of the next."""
    return [view(text, at, end) for at in (*range(start, end - INSIDE, INSIDE), max(start, end - INSIDE))]


CLASS = np.full(128, 30, np.uint8)
CLASS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = np.arange(26)
CLASS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 26
CLASS[[ord(c) for c in "0123456789"]] = 27
CLASS[[ord(c) for c in "\"':="]] = 28
CLASS[[ord(c) for c in " \t\n\r"]] = 29
CLASS[0] = 31
DIGIT, CLASSES = 27, 32


def encode(views: list[str]) -> np.ndarray:
    """Views as rows of characters, with a question mark for each that isn't ASCII."""
    return np.frombuffer("".join(views).encode("ascii", "replace"), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)


@dataclass
class Network:
    """One convolution, the strongest answer of each filter, and a logistic unit."""

    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    constant: float = 0.0
    threshold: float = 0.5

    @classmethod
    def of(cls, values: np.ndarray) -> Network:
        """The network whose filters, shifts, weights and constant stand in one row."""
        filters, shift, weights, constant = np.split(values, np.cumsum([CLASSES * WIDTH * FILTERS, FILTERS, FILTERS]))
        return cls(filters.reshape(-1, FILTERS), shift, weights, float(constant[0]))

    def answers(self, classes: np.ndarray) -> np.ndarray:
        """Answers at every place, of every view, by every filter; characters are looked up in pairs."""
        one = self.filters.astype(np.float32).reshape(WIDTH, CLASSES, FILTERS)
        codes = np.ascontiguousarray(classes.T, np.intp)
        pairs, places = codes[:-1] * CLASSES + codes[1:], len(codes) - WIDTH + 1
        total = (one[-1] + self.shift.astype(np.float32)).take(codes[WIDTH - 1 :], 0, mode="clip")
        for at in range(0, WIDTH - 1, 2):
            total += (one[at][:, None] + one[at + 1]).reshape(-1, FILTERS).take(pairs[at : at + places], 0, mode="clip")
        return total

    def score_letters(self, letters: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.answers(CLASS[letters[i : i + 256]]).max(0), 0) for i in range(0, len(letters), 256)]
        return 1 / (1 + np.exp(-np.concatenate(parts) @ self.weights - self.constant)) if parts else np.empty(0)

    def score(self, views: list[str]) -> np.ndarray:
        return self.score_letters(encode(views))


def hide(letters: np.ndarray, labels: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """The views with each secret in place of an ordinary token of them, or of a part of it if that is a long one.

    Without an ordinary token a secret stands alone.
    """
    secret, plain = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    end, shown = BEFORE + INSIDE, letters.copy()
    shown[secret] = letters[chance.choice(plain, len(secret))] if len(plain) else 0
    own, other = letters[secret, BEFORE:end], shown[secret, BEFORE:end]
    size, long = (own > 0).sum(1), (other > 0).all(1)
    place = np.arange(INSIDE) - np.where(long, chance.integers(INSIDE - size + 1), 0)[:, None]
    covered = (place >= 0) & (place < size[:, None])
    moved = np.take_along_axis(own, place.clip(0), 1)
    shown[secret, BEFORE:end] = np.where(covered, moved, np.where(long[:, None], other, 0))
    return shown


def improve(state: np.ndarray, step: int, classes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
    """One step of Adam; ``state`` has the network's values and the two running means of their slopes.

    Secrets that no pattern names are among the others, so the surer the network is of one, the less it unlearns it.
    """
    network = Network.of(state[0])
    answers = network.answers(classes)
    top = answers.max(0)
    best = (answers == top).argmax(0)
    top = np.maximum(top, 0)
    score = 1 / (1 + np.exp(-top @ network.weights - network.constant))
    error = np.where(labels == 1, score - 1, score * (1 - score)) * weight / len(labels)
    back = error[:, None] * network.weights * (top > 0)
    first = best + np.arange(len(labels))[:, None] * classes.shape[1]
    bins = [(classes.take(first + w).astype(np.intp) + w * CLASSES) * FILTERS + np.arange(FILTERS) for w in range(WIDTH)]
    filters = np.bincount(np.ravel(bins), np.tile(back.ravel(), WIDTH), CLASSES * WIDTH * FILTERS)
    slope = np.concatenate([filters, back.sum(0), error @ top, [error.sum()]])
    state[1] += 0.1 * (slope - state[1])
    state[2] += 0.001 * (slope**2 - state[2])
    state[0] -= RATE * (state[1] / (1 - 0.9**step)) / (np.sqrt(state[2] / (1 - 0.999**step)) + 1e-8)


def calibrate(network: Network, views: list[str], labels: np.ndarray, counts: np.ndarray | None = None) -> Network:
    """Scale scores to the secrets' share among held-out findings, then set the threshold.

    A view stands for as many findings as ``counts`` says, or for one. The highest score that keeps RECALL
    bounds the threshold, however low that is. It lies midway between that and the next harmless token below.
    Others that score like secrets may be some that no pattern names, so only those below all secrets are harmless.
    """
    counts = np.ones(len(views)) if counts is None else counts
    if not (labels == 1).any():
        network.threshold = 1.1
        return network
    raw = network.score(views)
    logit = np.log(np.clip(raw, 1e-6, 1 - 1e-6) / np.clip(1 - raw, 1e-6, 1))
    scale, shift = 1.0, 0.0
    for _ in range(200):
        error = (1 / (1 + np.exp(-scale * logit - shift)) - labels) * counts / counts.sum()
        scale, shift = max(0.05, scale - 0.05 * float((error * logit).sum())), shift - 0.05 * float(error.sum())
    network.weights, network.constant = network.weights * scale, network.constant * scale + shift
    score = network.score(views)
    order = np.argsort(np.where(labels == 1, score, np.inf))[: int((labels == 1).sum())]
    found = np.cumsum(counts[order])
    limit = score[order[np.searchsorted(found, (1 - RECALL) * found[-1], side="right")]]
    network.threshold = float(limit + score[(labels == 0) & (score < score[order[0]])].max(initial=0)) / 2
    return network


def train(labelled: DataFrame, most: int = MOST_FINDINGS) -> Network:
    """A network that learns from all findings of ``labelled`` (view, label): four fifths fit it, the rest set scale and threshold.

    The findings are dealt to learners, one task each. In every round each learner goes once through its own,
    starting from the mean of what all of them knew after the round before. Ordinary words far outnumber
    secrets and tokens with digits, so each of these kinds weighs no more than half of ``most`` findings.
    """
    kind = [F.col("label"), F.substring("view", BEFORE + 1, INSIDE).rlike("[0-9]").alias("digits")]
    sizes = {(r["label"], r["digits"]): r["count"] for r in labelled.groupBy(*kind).count().collect()}
    if {label for label, _ in sizes} != {0, 1}:
        return Network(np.zeros((CLASSES * WIDTH, FILTERS)), np.zeros(FILTERS), np.zeros(FILTERS), 0.0, 1.1)
    weigh = np.array([[min(1.0, most / 2 / sizes.get((label, digits), 1)) for digits in (False, True)] for label in (0, 1)])
    total = sum(sizes.values())
    weigh *= total / sum(weigh[label, int(digits)] * n for (label, digits), n in sizes.items())
    learners = min(MOST_LEARNERS, -(-total // LESSON))
    some = min(2048, max(64, total // learners // STEPS))

    place = F.xxhash64("view")
    dealt = labelled.repartition(learners, "view").withColumns({"learner": F.spark_partition_id(), "held": F.crc32("view") % 5 == 0})
    dealt = checkpoint_table(dealt.sortWithinPartitions(place, "view", "label"), "secret-findings")

    def lessons(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Findings of one learner after the other, in parts, with the secrets hidden; their labels and weights."""
        for number, batch in enumerate(batches):
            learner, labels = batch.column("learner").to_numpy(), batch.column("label").to_numpy()
            letters = encode(batch.column("view").to_pylist())
            weight = weigh[labels, (CLASS[letters[:, BEFORE : BEFORE + INSIDE]] == DIGIT).any(1).astype(int)]
            for own in dict.fromkeys(learner.tolist()):
                chance = np.random.default_rng([turn, own, number])
                rows = chance.permutation(np.flatnonzero(learner == own))
                yield own, hide(letters[rows], labels[rows], chance), labels[rows], weight[rows]

    def learn(turn: int, start: np.ndarray, steps: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for own, parts in groupby(lessons(batches, turn), key=lambda part: part[0]):
                state, step, seen = start.copy(), steps, 0
                for _, letters, labels, weight in parts:
                    classes = CLASS[letters]
                    for at in range(0, len(labels), some):
                        step += 1
                        improve(state, step, classes[at : at + some], labels[at : at + some], weight[at : at + some])
                    seen += len(labels)
                yield pa.record_batch([[own], [seen], [step], [state.tobytes()]], ["learner", "seen", "step", "state"])

        return run

    chance = np.random.default_rng(5)
    first = np.concatenate([chance.normal(0, 0.1, CLASSES * WIDTH * FILTERS), np.zeros(FILTERS), chance.normal(0, 0.1, FILTERS), [0]])
    state, steps = np.stack([first, 0 * first, 0 * first]), 0
    for turn in range(EPOCHS):
        learned = sorted(dealt.where("not held").mapInArrow(learn(turn, state, steps), "learner long, seen long, step long, state binary").collect())
        if learned:
            state = np.average([np.frombuffer(r["state"]).reshape(state.shape) for r in learned], 0, [r["seen"] for r in learned])
            steps = max(r["step"] for r in learned)
    network = Network.of(state[0])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters, labels, _ in lessons(batches, EPOCHS):
            score = network.score_letters(letters).clip(1e-6, 1 - 1e-6)
            views = [row.tobytes().decode("ascii") for row in letters]
            yield pa.record_batch([pa.array(views), pa.array(labels), pa.array(np.log(score / (1 - score)))], ["view", "label", "logit"])

    # One finding stands for all of its label whose scores are nearly the same: the lowest secret, the highest other.
    rated = dealt.where("held").mapInArrow(rate, "view string, label int, logit double")
    near = rated.groupBy("label", F.round(F.col("logit") * 200).alias("level")).agg(
        F.min_by("view", F.when(F.col("label") == 1, F.col("logit")).otherwise(-F.col("logit"))).alias("view"), F.count("*").alias("n")
    )
    held = sorted(near.collect())
    return calibrate(network, [r["view"] for r in held], np.array([r["label"] for r in held]), np.array([r["n"] for r in held], float))


def find_secrets(docs: DataFrame, most: int = MOST_FINDINGS) -> DataFrame:
    """All secrets of every text of ``docs`` (doc_id, text).

    Result, one row for each row of ``docs``: doc_id, found (kind, start, end of the pattern matches, by
    start and then kind) and added (the same for what the network adds). Places are code points, end
    exclusive. A null text has none. Without findings of both labels the network adds nothing.
    """
    place = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    found_type, other_type = pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("views", pa.list_(pa.string()))]))
    sql_place = "kind: string, start: long, end: long"
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def own_view(text: str, kind: str, start: int, end: int) -> str:
        return view(text, ASSIGN.match(text, start).start(2) if kind == "assign" else start, end)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, others = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base, rest = find_patterns(text)
                found.append([{"kind": k, "start": a, "end": b, "views": [own_view(text, k, a, b)]} for k, a, b in base])
                others.append([{"kind": k, "start": a, "end": b, "views": views(text, a, b)} for k, a, b in rest])
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, other_type), pa.array(others, other_type)], ["doc_id", "found", "others"])

    shape = f"array<struct<{sql_place}, views: array<string>>>"
    scanned = checkpoint_table(docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, found {shape}, others {shape}"), "secret-candidates")

    labelled = scanned.select(F.explode(F.flatten("found.views")).alias("view"), F.lit(1).alias("label")).unionByName(
        scanned.select(F.explode(F.flatten("others.views")).alias("view"), F.lit(0).alias("label"))
    ).distinct()
    network = train(labelled, most)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column("others").to_pylist()
            score = iter(network.score([v for row in others for s in row for v in s["views"]]))
            added = [[s for s in row if max([next(score) for _ in s["views"]]) >= network.threshold] for row in others]
            yield pa.record_batch([batch.column("doc_id"), pa.array(batch.column("found").to_pylist(), found_type), pa.array(added, found_type)], ["doc_id", "found", "added"])

    return scanned.mapInArrow(judge, f"doc_id {id_type}, found array<struct<{sql_place}>>, added array<struct<{sql_place}>>")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    join = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    merged = F.transform(
        F.array_sort(F.transform(F.concat("found", "added"), lambda s: F.struct(s["start"].alias("at"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s.alias("span")))),
        lambda s: s["span"],
    )
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(join(F.col("found")), 256).alias("base_sha256"), join(merged).alias("spans"), F.size("added").cast("long").alias("n_added"))
