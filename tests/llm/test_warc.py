"""WARC archives: round trips through Spark, filters on headers, files of other writers and odd payloads."""

from __future__ import annotations

import gzip
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessio.llm import warc

PAYLOADS = [b"", b"<p>one</p>", b"\r\n\r\nWARC/1.1\r\n\r\n" * 9000, os.urandom(200_000), b"<p>one</p>"]


def row(i, payload, kind="response", refers_to=None):
    return {"record_id": f"urn:test:{i}", "record_type": kind, "target_uri": f"http://a.example/{i}?é\n", "refers_to": refers_to, "payload": payload}


@pytest.mark.parametrize("pack", [warc.member, gzip.compress, bytes])
@pytest.mark.parametrize("with_payload", [True, False])
def test_records_are_read_and_skipped(pack, with_payload):
    raw = b"".join(pack(warc.record_bytes(row(i, payload), "2024-01-01T00:00:00Z")) for i, payload in enumerate(PAYLOADS))
    for wanted in ({0, 1, 2, 3, 4}, {4}, {0, 3}, set()):
        archive = warc.Archive(pa.BufferReader(raw), pack is not bytes)
        found = list(archive.records(lambda r, own=wanted: int(r["record_id"][-1]) in own, with_payload))
        assert [r["record_id"] for r in found] == [f"urn:test:{i}" for i in sorted(wanted)]
        assert [r["payload_bytes"] for r in found] == [len(PAYLOADS[i]) for i in sorted(wanted)]
        assert not with_payload or [r["payload"] for r in found] == [PAYLOADS[i] for i in sorted(wanted)]


def test_skipped_payloads_are_not_read():
    raw = b"".join(warc.member(warc.record_bytes(row(i, os.urandom(1 << 20)), "now")) for i in range(5))
    archive = warc.Archive(pa.BufferReader(raw), True)
    touched = []
    more = archive.more
    archive.more = lambda: touched.append(archive.at) or more()
    assert len(list(archive.records(lambda r: True, False))) == 5
    assert len(touched) == 6


def test_a_cut_archive_is_an_error():
    raw = warc.record_bytes(row(1, b"x" * 100), "now")
    with pytest.raises(EOFError):
        list(warc.Archive(pa.BufferReader(raw[:-50]), False).records(lambda r: True, True))


def test_a_changed_payload_is_an_error():
    raw = warc.record_bytes(row(1, b"abc"), "now").replace(b"abc", b"abd")
    with pytest.raises(ValueError, match="urn:test:1"):
        list(warc.Archive(pa.BufferReader(raw), False).records(lambda r: True, True))


def test_pages_come_back_with_equal_ones_stored_once(spark, tmp_path):
    rows = [(1, "a"), (2, "b"), (3, "a"), (10, "a"), (4, None), (9, None), (5, "longer text"), (6, "longer text"), (6, "longer text")]
    pages = spark.createDataFrame(rows, "key long, html string").withColumn("payload", F.encode("html", "UTF-8"))
    marked = {(r["key"], r["record_type"], r["refers_to"]) for r in warc.mark_revisits(pages, "key", "payload").collect()}
    assert marked == {(1, "revisit", 10), (3, "revisit", 10), (10, "response", None), (2, "response", None), (4, "revisit", 9), (9, "response", None), (5, "revisit", 6), (6, "response", None)}
    assert {r["key"] for r in warc.mark_revisits(pages, "key", "payload", least=5).where("record_type = 'revisit'").collect()} == {5}

    folder = str(tmp_path / "archives")
    named = warc.mark_revisits(pages, "key", "payload").select(F.format_string("id:%d", "key").alias("record_id"), "record_type", F.lit(None).cast("string").alias("target_uri"), F.format_string("id:%d", "refers_to").alias("refers_to"), "payload")
    warc.write_warc(named.repartition(3), folder)
    warc.write_warc(named.limit(0), folder)
    assert not [name for name in os.listdir(folder) if not name.endswith(".warc.gz")]
    back = warc.read_warc(spark, folder)
    assert back.count() == len(rows)
    one = back.where("record_id = 'id:10' and payload_bytes > 0").collect()
    assert [(r["payload"], r["target_uri"]) for r in one] == [(b"a", None)]
    heads = warc.read_warc(spark, folder, "record_id string, record_type string, payload_bytes long")
    assert {(r[0], r[2]) for r in heads.where("record_type = 'revisit'").collect()} == {("id:1", 1), ("id:3", 1), ("id:4", 0), ("id:5", 11)}
    assert warc.read_warc(spark, os.path.join(folder, sorted(os.listdir(folder))[0])).count() > 0
    with pytest.raises(Exception, match="new folder"):
        named.write.format("warc").mode("overwrite").save(folder)
