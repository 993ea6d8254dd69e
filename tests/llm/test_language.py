"""Language identification on held-out rows. The languages are made up of random syllables."""

from __future__ import annotations

import random

import numpy as np

from areatally.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tek", "ur"], "bb": ["sch", "und", "ei", "ög", "pf"], "cc": ["что", "на", "ли", "ка"]}


def text_in(rng: random.Random, lang: str) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 40)))


def test_finds_the_language_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, text_in(rng, lang), lang) for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    model = language.fit_languages(docs.where("doc_id < 200"))
    assert model.languages == ["aa", "bb", "cc"]
    found = language.identify_languages(docs.where("doc_id >= 200"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)


def test_odd_texts_and_missing_languages(spark):
    schema = "doc_id long, text string, lang string, score string, lang_pred int"
    docs = spark.createDataFrame([(1, "kalo mitek", "aa", "x", 1), (2, None, "aa", "x", 1), (3, "12 ... !", "bb", "x", 1),
                                  (4, "KALO", None, "x", 1), (4, "KALO", None, "x", 1), (5, "", "aa", "x", 1)], schema)
    model = language.fit_languages(docs)
    assert model.languages == ["aa"]
    found = {(r.doc_id, r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert found == {(1, "aa", 1.0), (2, "und", 0.0), (3, "und", 0.0), (4, "aa", 1.0), (5, "und", 0.0)}
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_probabilities_follow_the_counts(spark):
    """Against naive Bayes written out word for word."""
    rows = [(1, "aba", "x"), (2, "abb ab", "x"), (3, "bca", "y")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    ngrams, asked = language.NGrams(), "abca"
    totals = {"x": np.zeros(language.BUCKETS), "y": np.zeros(language.BUCKETS)}
    for _, text, lang in rows:
        for bucket in ngrams.buckets(text):
            totals[lang][bucket] += 1
    share = {"x": 2 / 3, "y": 1 / 3}
    joint = {}
    for lang, total in totals.items():
        p = (total + language.SMOOTHING) / (total + language.SMOOTHING).sum()
        joint[lang] = share[lang] * np.prod([p[b] for b in ngrams.buckets(asked)])
    best = max(joint, key=joint.get)
    lang, score = model.predict(*ngrams.counts(asked))
    assert lang == best and abs(score - joint[best] / sum(joint.values())) < 1e-4


def test_long_texts_are_read_in_pieces(monkeypatch):
    ngrams, text = language.NGrams(), "abc de " * 40
    monkeypatch.setattr(language, "PIECE_CHARS", 30)
    present, counts = ngrams.counts(text)
    expected = np.concatenate([ngrams.buckets(text[i:i + 30]) for i in range(0, len(text), 30)])
    assert np.array_equal(np.bincount(present, counts), np.bincount(expected))
