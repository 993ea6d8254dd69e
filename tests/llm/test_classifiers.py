"""The classifiers on held-out rows. The words and texts are made up, insults included."""

from __future__ import annotations

import random

import pytest

from areatally.llm import quality, toxicity
from areatally.llm.labelled import labelled_sample

WORDS = ["river", "stone", "morning", "carry", "quiet", "window", "paper", "summer", "garden", "letter", "under",
         "between", "almost", "the", "of", "and", "to", "simple", "answer", "market"]
INSULTS = ["blorgface", "snivelzak", "grumpkuz"]


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    rng, docs, labels = random.Random(4), [], []
    for i in range(600):
        words, toxic, good = prose(rng, rng.randint(5, 120)), i % 5 == 0, i % 4 != 0
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        docs.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), "x"))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string, label string"),
            spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int"))


def test_toxicity_finds_altered_insults_and_leaves_clean_texts(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 450"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 450"), model).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in scored)
    altered = ["a b.l.o.r.g.f.a.c.e and", "s n i v e l z a k", "the grumpxkuz", "SNIVELZAK!!", "blo-rgface"]
    assert (model.scores(altered) >= 0.5).all()
    assert (model.scores(["", " ", "...", "the river"]) < 0.5).all()
    long = "river stone " * 60_000
    assert model.scores([long, long + "snivelzak"]).round().tolist() == [0, 1]


@pytest.mark.parametrize("alphabet, gap, insult, altered", [
    ("абвгдежзиклмнопрстуфхц", " ", "блоргфаце", ["БЛОРГФАЦЕ!", "б л о р г ф а ц е", "блоргжфаце"]),
    ("αβγδεζηθικλμνξοπρστυφχψω", " ", "σνιβελζακ", ["ΣΝΊΒΕΛΖΑΚ", "σ.ν.ι.β.ε.λ.ζ.α.κ"]),
    ("ابتثجحخدذرزسشصضطظعغفقكلمنهوي", " ", "غرمبكز", ["غَرمبكز"]),
    ("天地人山水火木金土日月星風雨花草東西南北", "", "笨蠢", ["，笨蠢！"]),
    ("กขคงจฉชซญดตถทธนบปผพฟมยรลวส", "", "หฬฮอห", ["ก หฬฮอห"]),
    ("abcdełżąśćńó", " ", "żłobgłów", ["ŻŁOBGŁÓW", "zlobglow"])])
def test_toxicity_learns_insults_in_every_script(spark, alphabet, gap, insult, altered):
    rng = random.Random(6)  # the insults and all other words are random letters, made up for the test

    def text(*more: str) -> str:
        words = ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(30)] + list(more)
        return gap.join(rng.sample(words, len(words)))

    rows = [(i, text(*[insult] * (i < 100)), int(i < 100)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    assert (model.scores([text(insult) for _ in range(50)] + altered) >= 0.5).all()
    assert (model.scores([text() for _ in range(50)]) >= 0.5).mean() < 0.05


def test_toxicity_learns_rare_insults_from_all_labelled_texts(spark):
    rng = random.Random(8)  # the insults are made up for the test
    rare = ["quibbolt", "drazzfen", "wumpchik"]
    rows = []
    for i in range(16_000):
        words, toxic = prose(rng, 12), i % 2
        if toxic:
            words.insert(rng.randint(1, 12), rare[i // 2 % 3] if i < 60 else rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    assert (model.scores([f"the {w} and" for w in [*rare, *INSULTS, "quibxbolt"]]) >= 0.5).all()
    assert (model.scores([*WORDS, " ".join(WORDS)]) < 0.5).all()


def test_quality_separates_the_classes_and_scores_odd_texts(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id < 450"))
    scored = quality.score_quality(docs.where("doc_id >= 450"), model).collect()
    assert all((r.quality >= 0.5) == (r.doc_id % 4 != 0) for r in scored)
    odd = model.scores(["", " \n", "x", "word " * 200_000])
    assert ((0 <= odd) & (odd <= 1)).all() and odd[0] == odd[1]


def test_null_texts_repeats_and_missing_classes(spark, labelled):
    docs, labels = labelled
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    for fit, score, name in ((toxicity.fit_toxicity, toxicity.score_toxicity, "toxicity"),
                             (quality.fit_quality, quality.score_quality, "quality")):
        model = fit(docs, labels.limit(0))
        assert len({r[name] for r in score(odd, model).collect()}) == 1
        assert score(odd.limit(0), model).count() == 0


def test_samples_are_bounded_and_weighted(labelled):
    docs, labels = labelled
    rows = labelled_sample(docs, labels, "toxic", 60).collect()
    assert 80 < len(rows) < 160
    assert sum(r.weight for r in rows) == pytest.approx(600, rel=0.3)
