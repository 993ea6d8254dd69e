"""Periodic runs against a search of every start and period. All words are made up."""

from __future__ import annotations

import random

from areatally.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, collapse_runs, collapse_texts


def plain_runs(words: list[str]) -> list[dict]:
    n, out = len(words), []
    for period in range(1, n // MIN_REPEATS + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            last = end + period
            if last - start >= max(MIN_WORDS, MIN_REPEATS * period) and not any(
                    words[start:last - d] == words[start + d:last] for d in range(1, period)):
                out.append({"start": start, "length": last - start, "period": period})
            start = max(end, start + 1)
    return sorted(out, key=lambda r: (r["start"], r["period"]))


def plain_collapse(words: list[str], runs: list[dict]) -> str:
    dropped = {i for r in runs for i in range(r["start"] + r["period"], r["start"] + r["length"])}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_equal_to_a_plain_search():
    rng, n = random.Random(1), 0
    for _ in range(120):
        texts = []
        for _ in range(rng.randint(1, 6)):
            kinds, words = rng.choice([1, 2, 3, 30]), []
            for _ in range(rng.randint(0, 6)):
                passage = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, rng.choice([3, 12, 60])))]
                words += (passage * 9)[:len(passage) * rng.randint(1, 7) + rng.randrange(len(passage))]
            texts.append(" ".join(words))
        for text, (runs, collapsed) in zip(texts, collapse_texts(texts)):
            assert runs == plain_runs(text.split())
            assert collapsed == plain_collapse(text.split(), runs)
            n += len(runs)
    assert n > 500


def test_long_texts_with_long_and_short_periods():
    rng = random.Random(2)
    words = [str(rng.randrange(10**6)) for _ in range(30_000)]
    text = " ".join([*words, *words[:7000] * 4, *words])
    (runs, collapsed), = collapse_texts([text])
    assert runs == [{"start": 30_000, "length": 35_000, "period": 7000}]
    assert len(collapsed.split()) == 30_000 + 7000 + 23_000
    assert collapse_texts(["a " * 300_000]) == [([{"start": 0, "length": 300_000, "period": 1}], "a")]


def test_odd_rows(spark):
    schema = "doc_id long, text string, runs int, collapsed int"
    big = 2**60 + 1
    docs = spark.createDataFrame([(big, "é é\té é x é é é é é é", 1, 1), (2, None, 1, 1), (None, " \n ", 1, 1),
                                  (3, "b b b b b b", 1, 1), (3, "b b b b b b", 1, 1)], schema)
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    assert found == sorted([(big, [(4, 6, 1)], "é é é é x é"), (2, [], ""), (None, [], ""),
                            (3, [(0, 6, 1)], "b"), (3, [(0, 6, 1)], "b")], key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
