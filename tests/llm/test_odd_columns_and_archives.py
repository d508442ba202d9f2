"""Clashing column names in mixing, and archives whose dictionary is compressed. All texts are made up."""

import io
import struct

import zstandard

from spillway.llm import mixing, warc


def test_mixing_keeps_columns_named_like_its_own(spark):
    rows = [(i, f"word {i} more", "ab"[i % 2], i, i, i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens long, goal long, n_blocks long, slot_last long")
    mix = mixing.mixed(df).collect()
    assert {r.doc_id for r in mix} == set(range(40))
    assert all(r.tokens == r.goal == r.n_blocks == r.slot_last == r.doc_id for r in mix)


def test_archive_with_a_compressed_dictionary():
    samples = [f"<html><p>made up page {i} of many pages</p></html>".encode() * 3 for i in range(300)]
    dictionary = zstandard.train_dictionary(2000, samples).as_bytes()
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2026-05-04T00:00:00Z\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n"
    plain = io.BytesIO()
    warc.write_archive(plain, dictionary, iter([record, record]))
    records = plain.getvalue()[8 + len(dictionary) :]
    packed = zstandard.compress(dictionary)
    archive = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + records
    found = list(warc.read_archive(io.BytesIO(archive)))
    assert found == list(warc.read_archive(io.BytesIO(plain.getvalue())))
    assert [block for _, block in found] == [b"note", b"note"]
