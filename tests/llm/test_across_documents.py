"""Deduplication, mixing, URL lists and the pipeline against plain versions on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sessio.llm import exact, groups, mixing, near, repeats, url_lists

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents():
    """Texts with copies, edited copies, shared passages, nulls and repeated rows."""
    chance = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [" ".join(chance.choice(vocabulary, n)) for n in (3, 60, 120, 200, 400)]
    rows = [(i, text) for i, text in enumerate(base)]
    for i in range(10, 60):
        text = base[chance.integers(1, 5)].split(" ")
        for _ in range(chance.integers(0, 12)):
            text[chance.integers(len(text))] = chance.choice(vocabulary)
        rows.append((i, " ".join(text).replace(" ", "\n" if i % 3 else "  ", 2)))
    rows += [(70, base[3][:400] + " " + " ".join(chance.choice(vocabulary, 80))), (71, " ".join(["again"] * 130)), (72, " ".join(["again"] * 70)), (73, None), (74, ""), (75, " \n"), (2, base[2])]
    # Long words that have equal polynomial hashes, though they differ.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[b ^ k] for b in bits) for k in (0, 1))
    rows += [(80, f"{base[2]} {one} {base[3]}"), (81, f"{base[4]} {other} {base[1]}"), (82, one), (83, other)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_exact_copies_also_when_digests_clash(spark, documents):
    plain = defaultdict(list)
    for i, text in documents:
        plain[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.length(t).cast("string")):
        found = exact.find_copies(frame(spark, documents).withColumn("kept", F.lit(1)), digest=digest).collect()
        assert len(found) == len(documents)
        for row in found:
            group = plain[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(group), len(group), row["doc_id"] == min(group))
    assert exact.find_copies(frame(spark, [])).count() == 0


def plain_groups(rows):
    sets = {}
    for i, text in rows:
        found = WORD.findall((text or "").lower())
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if j < i and shared and 100 * shared >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_match_all_pairs(spark, documents, monkeypatch):
    expected = plain_groups(documents)
    assert len(set(g for _, g in expected.values())) < len(expected) - 5
    found = lambda: {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.find_near_copies(frame(spark, documents)).collect()}
    assert found() == expected
    # Groups larger than a block are compared block by block.
    monkeypatch.setattr(near, "TEXTS_PER_BLOCK", 3)
    monkeypatch.setattr(near, "SHINGLES_PER_BLOCK", 900)
    assert found() == expected
    assert near.find_near_copies(frame(spark, [])).count() == 0


def test_signatures_that_are_near_share_a_key():
    chance = np.random.default_rng(2)
    one = chance.integers(0, 1 << 16, near.VALUES).astype("<u2")
    spread = [*np.flatnonzero(np.arange(near.VALUES) % 4 < 2), 2, 6]  # two or three of every four
    for places in [spread, *(chance.permutation(near.VALUES)[: near.MOST_DIFFERENT] for _ in range(2000))]:
        other = one.copy()
        other[places] ^= 1
        keys = near.chunk_keys(np.stack([one, other]))
        assert len(places) == near.MOST_DIFFERENT and (keys[0] == keys[1]).any()


def test_connected_follows_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = {r["node"]: r["component"] for r in groups.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 103: 100}


def test_connected_when_links_differ_each_time_they_are_computed(spark):
    def stars(batches):
        for batch in batches:
            for first in batch.column("id").to_pylist():
                nodes = np.arange(20) + 20 * first
                yield pa.record_batch([pa.array(nodes), pa.array(np.full(20, np.random.default_rng().choice(nodes)))], ["a", "b"])

    found = groups.connected(spark.range(50).mapInArrow(stars, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: i // 20 * 20 for i in range(1000)}


@pytest.mark.parametrize("bits", [1 << 26, 64, 1])
def test_rows_without_listed_values(spark, monkeypatch, bits):
    monkeypatch.setattr(groups, "BITS", bits)
    rows = spark.createDataFrame([(i if i else None, str(i)) for i in [*range(200), 7, 8]], "doc_id long, text string")
    for listed in [[], [None], [7, 11, 190, 500], [None, *range(1, 200)]]:
        left = groups.without(rows, "doc_id", spark.createDataFrame([(i,) for i in listed], "doc_id long"))
        assert left.columns == rows.columns
        assert sorted(map(str, left.collect())) == sorted(str(r) for r in rows.collect() if r["doc_id"] not in listed)


def plain_removal(rows, window):
    found, first = {i: WORD.findall(text or "") for i, text in rows}, {}
    for i in sorted(found):
        for k in range(len(found[i]) - window + 1):
            first.setdefault(tuple(found[i][k : k + window]), i)
    out = {}
    for i, own in found.items():
        gone = {k + m for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < i for m in range(window)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())
    return out


@pytest.mark.parametrize(("window", "first"), [(50, 25), (50, 7), (12, 25)])
def test_repeated_passages_match_all_windows(spark, documents, window, first):
    rows = repeats.remove_repeats(frame(spark, documents), window, first).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == plain_removal(documents, window)
    assert len(rows) == len(documents)


def test_repeated_passages_of_nothing(spark):
    assert repeats.remove_repeats(frame(spark, [])).count() == 0
    assert repeats.remove_repeats(frame(spark, [(1, "short"), (None, None)])).where("n_removed = 0").count() == 2


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 5 else None) for i in range(4000)]
    rows += [(5000 + i, "w", "small") for i in range(20)] + [(6000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clashing name"))
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    by_source = defaultdict(list)
    for row in found:
        by_source[row["source"]].append(row)
        assert row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
        assert all(0 <= p <= 1 for p in row["positions"]) and row["positions"] == sorted(row["positions"])
    total = sum(r["size"] for r in found)
    assert abs(sum(own[0]["target"] for own in by_source.values()) - total) < 1e-3
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 7
    assert by_source["small"][0]["target"] == 60
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    order = [r["positions"][0] for r in found if r["positions"]]
    assert order == sorted(order)

    # The third source's weight grows during training, so most of its words come late.
    assert np.mean([p < 0.5 for r in by_source["s1"] for p in r["positions"]]) < 0.45


def test_packing_keeps_the_training_order(spark):
    chance = np.random.default_rng(4)
    text = lambda: " ".join(chance.choice(["one", "two", "three", "four"], chance.integers(20, 90)))
    docs = spark.createDataFrame([(i, text(), f"s{i % 3}", "clashing name") for i in range(3000)], "doc_id long, text string, source string, segments string")
    mixed = corpus_pipeline.checkpoint_table(corpus_pipeline.mix_by_source(spark, docs, ""), "test")
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    last = max(r["sequence_id"] for r in packed)
    early = [np.mean([r["sequence_id"] < last / 2 for r in packed if r["doc_id"] % 3 == source]) for source in range(3)]
    # The first source's weight falls from 6 to 4 during training, the third one's grows from 0.5 to 1.5.
    assert early[0] > 0.52 > early[1] and early[2] < 0.45
    stretches = corpus_pipeline.in_stretches(mixed).groupBy("stretch").count().collect()
    assert len(stretches) == 64 and max(r["count"] for r in stretches) - min(r["count"] for r in stretches) <= 1


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_urls_are_judged_as_lists_stood(spark):
    captures = spark.createDataFrame([
        (1, "http://user@A.Example.com:80/x", "2024-01-15"), (2, "http://a.example.com/x", "2024-02-15"), (3, "http://a.example.com", "2024-03-15"),
        (4, "https://notexample.com/", "2024-01-15"), (5, "https://b.org/ads/1?q", "2024-01-15"), (6, "https://b.org/adsense", "2024-01-15"),
        (7, None, "2024-01-15"), (8, "nonsense", None), (1, "http://user@A.Example.com:80/x", "2024-01-15"),
    ], "id long, url string, day string").withColumn("fetched_at", F.col("day").cast("timestamp"))
    entries = spark.createDataFrame([
        ("bad", "example.com", "add", "2024-01-01"), ("bad", "example.com", "add", "2024-01-10"), ("bad", "example.com", "remove", "2024-02-01"),
        ("bad", "Example.com/", "add", "2024-03-15"), ("ads", "b.org/ads", "add", "2023-01-01"), ("ads", None, "add", "2023-01-01"),
    ], "list_name string, pattern string, action string, listed_at string").withColumn("listed_at", F.col("listed_at").cast("timestamp"))
    found = url_lists.judge_captures(captures, entries).collect()
    assert sorted((r["id"], r["lists"]) for r in found) == [(1, ["bad"]), (1, ["bad"]), (2, []), (3, ["bad"]), (4, []), (5, ["ads"]), (6, []), (7, []), (8, [])]
    assert url_lists.judge_captures(captures, entries.limit(0)).where("blocked").count() == 0


def test_pipeline_keeps_one_of_each_text(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.checkpoint_table(stage(spark, docs, folder), "test")
        rows.append(docs.count())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert rows == sorted(rows, reverse=True) and docs.select("text").distinct().count() == docs.count() > 0
    assert corpus_pipeline.run(spark, folder).where("offset + length > 2048").count() == 0
