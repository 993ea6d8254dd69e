"""Licence scans, page archives and preference formatting. All rows are made up."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
from pathlib import Path

import pytest

from areatally.llm import licenses, preferences, warc
from areatally.llm.license_texts import TEXTS


def test_licences_match_whole_texts_and_lines_only(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + TEXTS["MIT"].upper().replace(",", " ;").replace("LICENSE", "LICENCE")
    rows = [(1, mit), (2, "Prose.\nReleased  under the MIT Licence\nmore"), (3, TEXTS["MIT"] + " And more."),
            (4, None), (5, ""), (6, "Licensed under the terms of the Apache License version 2.0"),
            (7, "We once mentioned that it was released under the MIT License."), (2, "(c) x\nCC BY-NC 4.0")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    assert {(r.doc_id, r.unit, r.line, r.license_id) for r in found} == {
        (1, "text", 0, "MIT"), (2, "line", 2, "MIT"), (6, "text", 0, "Apache-2.0")}
    assert licenses.scan_licenses(docs.limit(0), licenses.known_licenses(spark)).count() == 0


def test_every_known_text_finds_itself(spark):
    known = licenses.known_licenses(spark)
    docs = known.where("length(text) > 200").selectExpr("row_number() OVER (ORDER BY text) AS doc_id", "*")
    found = licenses.scan_licenses(docs, known).where("unit = 'text'").join(
        docs.selectExpr("doc_id", "license_id AS own"), "doc_id")
    assert found.where("own = license_id").count() == len(TEXTS)


@pytest.mark.parametrize("name, license_id", [
    ("Apache-2.0", "Apache-2.0"), ("GPL-2", "GPL-2.0"), ("GPL-3", "GPL-3.0"), ("LGPL-2.1", "LGPL-2.1"),
    ("LGPL-3", "LGPL-3.0"), ("MPL-2.0", "MPL-2.0"), ("CC0-1.0", "CC0-1.0"),
    ("Artistic", "Artistic-1.0-Perl"), ("GFDL-1.2", "GFDL-1.2"), ("GFDL-1.3", "GFDL-1.3")])
def test_full_texts_of_long_licences_match(spark, name, license_id):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("this system has no copy of the licence")
    text = path.read_text()
    docs = spark.createDataFrame([(1, text), (2, " ".join(text.split())), (3, text + "\nmore")],
                                 "doc_id long, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).where("unit = 'text'").collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(1, license_id), (2, license_id)}


def test_lines_that_nearly_are_copyright_statements_take_no_time(spark):
    known = licenses.known_licenses(spark)
    lines = ["(c) " + "A" * 10_000 + "1", "(c) " + "A " * 10_000 + "1", "(c) " * 3000, "copyright " * 3000]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    licenses.scan_licenses(docs.limit(0), known).count()
    start = time.monotonic()
    assert licenses.scan_licenses(docs, known).count() == 0
    assert time.monotonic() - start < 20


def test_only_the_copyright_statement_is_passed_over(spark):
    rows = ["Copyright 2020 Jane Doe. Licensed under the MIT License.",
            "Copyright (c) 2020 Acme, Inc. and others " + " ".join(TEXTS["MIT"].split()),
            "Длинная статья о реках.\n(c) 2020 Jane Doe\nLicensed under the MIT License.",
            "\n\n© 2020 Jane Doe\nReleased under the MIT License\nprose",
            "Copyright 2020 Jane Doe. A story follows.\nLicensed under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    assert {(r.doc_id, r.unit, r.line, r.license_id) for r in found} == {
        (0, "text", 0, "MIT"), (1, "text", 0, "MIT"), (2, "line", 3, "MIT"), (3, "line", 4, "MIT"),
        (4, "line", 2, "MIT")}


def test_archives_hold_each_payload_once(spark, scratch):
    big, small = "<p>é</p>" * 300, "x" * 999
    rows = [(1, "http://a/ b\n", big), (7, None, big), (3, "u", big), (4, "u", small), (5, "u", small), (6, "u", None),
            (8, "u", ""), (-2, "u", big + "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "x") for r in [*rows, (None, "u", big)]],
                                  "page_id long, url string, html string, digest string")
    files = warc.write_archives(pages, scratch + "/archives")
    got = {r.page_id: r for r in warc.read_archives(spark, scratch + "/archives", files).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 7, 3: 7, 7: None, 4: None, 5: None, 6: None, 8: None, -2: None}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i].payload_digest == hashlib.sha1(payload).hexdigest() and got[i].payload_bytes == len(payload)
        assert got[i].payload == (payload if got[i].record_type == "response" else None)
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_damaged_archives_are_errors():
    good = warc.record_member(1, "u", b"abc", hashlib.sha1(b"abc").hexdigest(), None, "2025-01-01T00:00:00Z")
    assert [p for _, p in warc.read_records(good * 3)] == [b"abc"] * 3
    wrong = gzip.compress(gzip.decompress(good).replace(b"\r\n\r\nabc", b"\r\n\r\nabd"))  # corrupted on purpose
    for damaged in (good[:-9], wrong, good + b"rubbish"):
        with pytest.raises(Exception):
            list(warc.read_records(damaged))


def test_preferences_share_the_longest_prompt(spark):
    schema = "conv_id long, turn int, role string, text string, part string"
    chat = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?")]
    chosen = [*chat, (1, 3, "assistant", "so"), (1, 3, "assistant", "so"), (2, 0, "user", None), (3, 0, "user", "q"),
              (4, None, "user", "lost"), (None, 0, "user", "lost")]
    rejected = [*chat, (1, 3, "assistant", "no"), (1, 4, "user", "oh"), (2, 0, None, None), (3, 0, "user", "q")]
    sides = [spark.createDataFrame([(*r, "x") for r in rows], schema) for rows in (chosen, rejected)]
    got = {(r.conv_id, r.part, r.turn): (r.rendered, r.learn) for r in preferences.format_preferences(*sides).collect()}
    assert {k: v[1] for k, v in got.items()} == {
        (1, "prompt", 0): False, (1, "prompt", 1): False, (1, "prompt", 2): False, (1, "chosen", 3): True,
        (1, "rejected", 3): True, (1, "rejected", 4): False, (2, "chosen", 0): False, (2, "rejected", 0): False,
        (3, "prompt", 0): False}
    assert got[1, "chosen", 3][0] == "<|im_start|>assistant\nso<|im_end|>\n"
    assert preferences.format_preferences(*(s.limit(0) for s in sides)).count() == 0


def plain_preferences(chosen: list, rejected: list) -> set:
    """Rows of one pair of conversations, each a list of (role, text), as (part, turn, rendered, learned text)."""
    split = 0
    while split < min(len(chosen), len(rejected)) and chosen[split] == rejected[split]:
        split += 1
    parts = [("prompt", 0, chosen[:split])]
    if len(chosen) > split or len(rejected) > split:
        parts += [("chosen", split, chosen[split:]), ("rejected", split, rejected[split:])]
    rows = set()
    for part, start, turns in parts:
        for i, (role, text) in enumerate(turns, start):
            learned = f"{text}<|im_end|>\n" if part != "prompt" and role == "assistant" else ""
            rows.add((part, i, f"<|im_start|>{role}\n{text}<|im_end|>\n", learned))
        if not turns and part != "prompt":
            rows.add((part, start, "", ""))
    return rows


def test_preferences_equal_a_plain_version(spark):
    """Random chats, made up, some of them equal, cut short or without a partner."""
    rng = random.Random(4)
    pairs = {}
    for conv in range(150):
        chat = [(rng.choice(["user", "assistant"]), rng.choice(["yes", "é no", ""])) for _ in range(rng.randint(0, 6))]
        other = chat[:rng.randint(0, len(chat))] + [("assistant", "other")] * rng.randint(0, 2)
        pairs[conv] = (chat, rng.choice([other, other, chat, []]))
    schema = "conv_id long, turn int, role string, text string"
    sides = [spark.createDataFrame([(c, i, *t) for c, pair in pairs.items() for i, t in enumerate(pair[side])], schema)
             for side in (0, 1)]
    got = {(r.conv_id, r.part, r.turn, r.rendered, r.rendered[r.masked:])
           for r in preferences.format_preferences(*sides).collect()}
    assert got == {(c, *row) for c, pair in pairs.items() for row in plain_preferences(*pair)}
