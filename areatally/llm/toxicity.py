"""Toxicity: a support vector machine over a gapped-subsequence string kernel.

Two words are alike when they share subsequences of four characters, each weighted
down for every character it skips. So insults with inserted or changed characters stay
close to the plain ones. Nyström landmarks turn the kernel into a few hundred dimensions for
training. Afterwards landmarks and machine fold into one table with a weight per
subsequence, and scoring a text is a handful of table look-ups per character. Letters of all scripts count.

A text is as toxic as its worst word. The labels of whole texts therefore
say which word to learn from only in turns: the machine picks the worst
word of each toxic text, learns from those, and picks again. Words that many toxic and
hardly any clean texts use are learned from too, as a worse one may always stand beside them.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.llm.labelled import labelled_sample
from areatally.llm.scoring import with_scores
from areatally.operators.ranking import materialize

TEXTS_A_CLASS = 1500
COUNTED_TEXTS_A_CLASS = 100_000
TELLING_WORDS = 2000
LONGEST_TRAINING_TEXT = 20_000
LANDMARKS = 384
CLEAN_WORDS = 6000
COMMON_WORDS = 1000  # telling words that the machine itself is fitted to
SETTLING_TURNS = 20
ROUNDS = 3
TELLING_RATIO = 30
CONTEXTS = 5
LIKELY_MARGIN = -0.3
SPAN = 6  # characters that a subsequence of four may stretch over
SKIP_WEIGHT = 0.5
TOXIC_MARGIN = 0.3  # where a score reaches 0.5; above 0, as chance likenesses come just above it
SPACE = 27
BLANK = chr(SPACE)
LATIN_KEYS = 1 << 20
MIXER = 0x9E3779B97F4A7C15
LATIN = re.compile(r"LATIN (?:SMALL|CAPITAL) LETTER (?:DOTLESS )?([A-Z])(?: WITH .*)?$")
VOWEL = re.compile(r"VOWEL|CHARACTER SARA|CHARACTER MAI HAN-AKAT")
FIRST_UNSPACED = 0xE00
# Thai, Lao, Tibetan, Burmese and Khmer; then Japanese syllables and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff]+)|"
                      "[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
OFFSETS = list(combinations(range(1, SPAN), 3))
SLICE_CHARS = 1 << 18


def _letter_codes() -> np.ndarray:
    """For each character: 1 to 26 for Latin letters without case and accents, 27 for white
    space, the code point for other letters and vowel signs, 0 for what is passed over."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(len(codes)):
        c = chr(i)
        if c.isspace():
            codes[i] = SPACE
        elif c.isalpha():
            parts = unicodedata.normalize("NFKD", c.casefold())
            plain = "".join(x for x in parts if not unicodedata.combining(x))
            c = plain if len(plain) == 1 else c
            latin = LATIN.match(unicodedata.name(c, ""))
            codes[i] = ord(latin[1]) - 64 if latin else ord(c)
        elif unicodedata.category(c) in ("Mn", "Mc") and VOWEL.search(unicodedata.name(c, "")):
            codes[i] = i
    return codes


LETTERS = _letter_codes()


def _windows(run: re.Match) -> str:
    text, size = run[0], 4 if run[1] else 2
    parts = [text[i:i + size] for i in range(max(1, len(text) - size + 1))]
    return BLANK + BLANK.join(parts) + BLANK


def letters(text: str) -> np.ndarray:
    """Letter codes of a text, with white space at both ends. Digits and
    punctuation are dropped, and letters that stand alone in a row are joined, so
    ``i.d.i.o.t`` and ``i d i o t`` read as one word. Scripts that put no spaces between words
    are read in overlapping pieces: of two characters for Chinese and Japanese, else of four."""
    if not text.isascii():
        text = text.casefold()
    codes = LETTERS[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[SPACE], codes[codes > 0], [SPACE]]).astype(np.uint32)
    space = codes == SPACE
    between = np.zeros(len(codes), bool)
    between[2:-2] = space[2:-2] & space[:-4] & space[4:] & ~space[1:-3] & ~space[3:-1]
    codes = codes[~between]
    if codes.max() >= FIRST_UNSPACED:
        codes = np.frombuffer(UNSPACED.sub(_windows, _as_text(codes)).encode("utf-32-le"), np.uint32)
    return codes


def _as_text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def split_words(text: str) -> list[str]:
    """The words of a text in order, each as a string of letter codes."""
    return [w for w in _as_text(letters(text)).split(BLANK) if w]


def words_of(text: str) -> set[str]:
    return set(split_words(text))


def _mixed(codes: np.ndarray, position: int) -> np.ndarray:
    """A 64-bit hash of each letter at one of the four positions of a subsequence."""
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64((MIXER * (2 * position + 1)) % 2**64)
    return (x ^ x >> np.uint64(29)) * np.uint64(MIXER)


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each choice of offsets: the subsequence that starts at each character, as
    a key, and the number of characters it skips.

    Latin letters and spaces alone give keys below ``LATIN_KEYS``; with any other letter
    the key is a 64-bit hash.
    """
    n = len(codes)
    d = np.concatenate([codes, np.zeros(SPAN, codes.dtype)])
    if codes.max(initial=0) <= SPACE:
        d = d.astype(np.int32)
        a, b, c = d[:n] << 15, d << 10, d << 5
    else:
        a, b, c, d = (np.where(d > SPACE, _mixed(d, i), d.astype(np.uint64) << np.uint64(15 - 5 * i)) for i in range(4))
        a = a[:n]
    for i, j, k in OFFSETS:
        yield a ^ b[i:i + n] ^ c[j:j + n] ^ d[k:k + n], k - 3


def _word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and weight of all subsequences of the words."""
    gap = "\0" * SPAN
    codes = np.frombuffer("".join(BLANK + w + BLANK + gap for w in words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 + SPAN for w in words])
    filled = np.concatenate([codes, np.zeros(SPAN, np.uint32)]) > 0
    found = []
    for (key, skipped), (_, _, k) in zip(subsequences(codes), OFFSETS):
        real = filled[:len(codes)] & filled[k:k + len(codes)]
        found.append((owner[real], key[real].astype(np.uint64), np.full(real.sum(), SKIP_WEIGHT**skipped)))
    return tuple(np.concatenate(x) for x in zip(*found))


class Keys:
    """Finds the places of subsequences in a sorted array of keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.maybe = np.zeros(LATIN_KEYS, bool)  # most keys are unknown, and this tells so at once
        self.maybe[keys % LATIN_KEYS] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are known, and the place of each of those."""
        known = np.flatnonzero(self.maybe[keys & np.uint64(LATIN_KEYS - 1)])
        place = np.searchsorted(self.keys, keys[known])
        same = self.keys[np.minimum(place, len(self.keys) - 1)] == keys[known]
        return known[same], place[same]


class Landmarks:
    """The map from words to the space that the landmark words span."""

    def __init__(self, words: list[str]):
        owner, index, weight = _word_features(words)
        self.used = Keys(np.unique(index))
        rows = self._dense(owner, index, weight, len(words))
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        values, vectors = np.linalg.eigh(rows @ rows.T + 1e-3 * np.eye(len(words)))
        self.to_space = rows.T @ (vectors / np.sqrt(values) @ vectors.T)

    def _dense(self, owner, index, weight, n: int) -> np.ndarray:
        width = len(self.used.keys)
        known, column = self.used.find(index)
        return np.bincount(owner[known] * width + column, weight[known], n * width).reshape(n, width)

    def embed(self, words: list[str]) -> np.ndarray:
        parts = [words[i:i + 1000] for i in range(0, len(words), 1000)]
        return np.concatenate([self._dense(*_word_features(p), len(p)) @ self.to_space for p in parts])

    def weights(self, direction: np.ndarray) -> np.ndarray:
        """Weight of each used subsequence for a direction in the landmarks' space."""
        return self.to_space @ direction


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 12) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the bias comes last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        part = x[inside] * weight[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + np.eye(len(w)), part.T @ y[inside])
        if np.abs(new - w).max() < 1e-4:
            break
        w = new
    return w


def altered(word: str) -> list[str]:
    """The word with one letter doubled or one letter put in, at each inner place."""
    return [word[:i] + c + word[i:] for i in range(1, len(word)) for c in (
        word[i - 1], chr((7 * i + ord(word[i])) % 26 + 1) if word[i] < BLANK else word[7 * i % len(word)])]


class ToxicityModel:
    """A weight per subsequence, and a bias per word."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, bias: float):
        self.bias = bias
        self.known, self.weights = Keys(keys), weights.astype(np.float32)
        latin = np.zeros(LATIN_KEYS)
        latin[keys[keys < LATIN_KEYS].astype(int)] = weights[keys < LATIN_KEYS]
        self.tables = [(latin * SKIP_WEIGHT**s).astype(np.float32) for s in range(SPAN - 3)]

    def _values(self, codes: np.ndarray) -> np.ndarray:
        """The summed weights of the subsequences that start at each character."""
        value = np.zeros(len(codes), np.float32)
        for key, skipped in subsequences(codes):
            if key.dtype == np.int32:
                value += self.tables[skipped][key]
            elif len(self.weights):
                at, place = self.known.find(key)
                value[at] += self.weights[place] * np.float32(SKIP_WEIGHT**skipped)
        return value

    def margin(self, text: str) -> float:
        """The margin of the text's worst word; without any word that of a blank."""
        worst = 0.0 if not text else -np.inf
        codes = letters(text)
        starts = np.flatnonzero(codes == SPACE)
        at = 0
        while at < len(codes) - 1:  # slices end between words, so memory stays bounded
            later = starts[np.searchsorted(starts, at + SLICE_CHARS):]
            end = int(later[0]) if len(later) else len(codes) - 1
            part = codes[at:end + 1]
            worst = max(worst, float(np.add.reduceat(self._values(part), np.flatnonzero(part == SPACE)).max()))
            at = end
        return worst + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        margins = np.array([self.margin(t) for t in texts], float)
        return 1 / (1 + np.exp(-4 * np.clip(margins - TOXIC_MARGIN, -50, 50)))


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``word`` of about ``COUNTED_TEXTS_A_CLASS`` labelled texts a class: how many ``toxic`` and ``clean``
    ones hold it, and after how many different words it comes in toxic ones (``contexts``). ``BLANK`` counts
    the texts. The plan is the same however many labels there are: texts are never shuffled."""
    rows = labelled_sample(docs, labels, "toxic", COUNTED_TEXTS_A_CLASS)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, before = (Counter(), Counter()), set()
            for text, label in zip(batch.text, batch.label):
                words = split_words(text)
                seen[label].update({BLANK, *words})
                if label:
                    before.update(zip(words, [BLANK, *words]))
            clean, toxic = seen
            yield pd.DataFrame([(w, toxic[w], clean[w], None) for w in toxic.keys() | clean.keys()]
                               + [(w, 0, 0, crc32(b.encode())) for w, b in before],
                               columns=["word", "toxic", "clean", "before"]).astype({"before": "Int64"})

    found = rows.select("text", "label").mapInPandas(counted, "word string, toxic long, clean long, before long")
    return found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                     F.count_distinct("before").alias("contexts"))


def telling_words(counts: DataFrame) -> dict[str, int]:
    """The ``TELLING_WORDS`` most frequent words that come ``TELLING_RATIO`` times as often in toxic texts and after
    at least ``CONTEXTS`` different words there, with the number of those texts.

    Copies of one text always repeat the same neighbours, so each different word before counts as
    one sighting. There must be more of them than chance gives any word of the vocabulary.
    """
    counts = materialize(counts, "toxicity-words")
    texts = counts.where(F.col("word") == BLANK).first()
    if not texts or not texts.toxic or not texts.clean:
        return {}
    share, toxic, clean = texts.toxic / (texts.toxic + texts.clean), F.col("toxic"), F.col("clean")
    sighting = F.log(toxic / (toxic + clean) / share) + F.when(
        clean > 0, clean / toxic * F.log(clean / (toxic + clean) / (1 - share))).otherwise(0)
    found = counts.where((F.col("word") != BLANK) & (F.col("contexts") >= CONTEXTS) & (toxic >= CONTEXTS)
                         & (toxic > TELLING_RATIO * texts.toxic / texts.clean * (clean + 0.1))
                         & (F.least("contexts", "toxic") * sighting > np.log(counts.count())))
    most = found.select("word", "toxic").orderBy(F.desc("toxic"), "word").limit(TELLING_WORDS)
    return {r.word: r.toxic for r in most.collect()}


def settle(keys: np.ndarray, weights: np.ndarray, bias: float, toxic: list[str],
           clean: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and weights with which all ``toxic`` words are found, the rare ones too.

    Each word that the machine leaves too low gets a kernel term of its own. Clean words that
    this lifts are lowered again in the same way, in turns.
    """
    own = np.unique(np.concatenate([keys, _word_features(toxic)[1]]))
    all_weights = np.zeros(len(own))
    all_weights[np.searchsorted(own, keys)] = weights
    places = Keys(own)

    def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, key, weight = _word_features(words)
        known, place = places.find(key)
        order = np.argsort(owner[known], kind="stable")
        return owner[known][order], place[order], weight[known][order]

    sides = [(features(toxic), len(toxic), 1), (features(clean), len(clean), -1)]
    owner, place, weight = sides[1][0]
    at_first = np.bincount(owner, all_weights[place] * weight, len(clean)) + bias
    limits = [np.full(len(toxic), 2 * TOXIC_MARGIN), np.maximum(at_first, 0)]
    for _ in range(SETTLING_TURNS):
        changed = False
        for ((owner, place, weight), n, sign), limit in zip(sides, limits):
            now = np.bincount(owner, all_weights[place] * weight, n) + bias
            starts = np.searchsorted(owner, np.arange(n + 1))
            for i in np.flatnonzero(sign * (limit - now) > 0.01):
                at, w = place[starts[i]:starts[i + 1]], weight[starts[i]:starts[i + 1]]
                step = limit[i] - bias - all_weights[at] @ w
                if sign * step > 0:
                    np.add.at(all_weights, at, step / (w @ w) * w)
                    changed = True
        if not changed:
            break
    return own, all_weights


def learn(toxic: list[str], clean: list[str], telling: dict[str, int]) -> ToxicityModel:
    """Fit the model on texts of both classes and on the telling words of all texts. Without toxic or without clean
    texts every text gets the same score, 0 or 1."""
    in_toxic, seen, in_clean = [words_of(t) for t in toxic], Counter(), Counter()
    for words in in_toxic:
        seen.update(words)
    for t in clean:
        in_clean.update(words_of(t))
    if not seen or not in_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 10.0 if seen else -10.0)
    # How much more often a word comes in toxic texts; one chance find counts little.
    margin = {w: np.log((n + 0.1) / (len(toxic) + 1)) - np.log((in_clean[w] + 1) / (len(clean) + 1))
              for w, n in seen.items()}
    ranked = sorted(margin, key=lambda w: (-margin[w], w))
    clean_words = [w for w, _ in sorted(in_clean.items(), key=lambda x: (-x[1], x[0]))]
    marks = Landmarks(list(dict.fromkeys(ranked[:LANDMARKS // 2] + clean_words[:LANDMARKS // 2])))
    suspects, all_clean = [w for w in ranked if margin[w] > 0], clean_words
    clean_words = clean_words[:CLEAN_WORDS]
    apart = marks.embed(clean_words)
    common = sorted(telling, key=lambda w: (-telling[w], w))[:COMMON_WORDS]
    for turn in range(ROUNDS):
        worst = Counter(max(ws, key=lambda w: (margin.get(w, -np.inf), w)) for ws in in_toxic if ws)
        if telling:  # a text without any word like those is probably labelled by mistake
            worst = Counter({w: n for w, n in worst.items() if turn and margin.get(w, -np.inf) > LIKELY_MARGIN})
        worst.update({w: max(seen[w], 1) - worst[w] for w in common})
        words = list(worst)
        changed = [(v, worst[w] / (2 * len(w))) for w in words for v in altered(w) if v not in in_clean]
        count = np.array([worst[w] for w in words] + [c for _, c in changed], float)
        x = np.vstack([marks.embed(words + [v for v, _ in changed]), apart])
        y = np.r_[np.ones(len(count)), -np.ones(len(apart))]
        w = fit_svm(x, y, np.r_[count * (len(apart) / (4 * count.sum())), np.ones(len(apart))])
        weights = marks.weights(w[:-1])
        model = ToxicityModel(marks.used.keys, weights, w[-1])

        def margins(words: list[str]) -> np.ndarray:
            owner, key, weight = _word_features(words)
            known, place = marks.used.find(key)
            return np.bincount(owner[known], weights[place] * weight[known], len(words)) + w[-1]

        if suspects:
            margin = dict(zip(suspects, margins(suspects)))
        near = margins(all_clean)
        known = set(clean_words)
        hard = [all_clean[i] for i in np.argsort(-near)[:1000] if near[i] > -0.8 and all_clean[i] not in known]
        if hard:
            clean_words = clean_words + hard
            apart = np.vstack([apart, marks.embed(hard)])
    if telling:
        forms = dict.fromkeys([*telling, *(v for w in telling for v in altered(w) if v not in in_clean)])
        clean_words = [w for w in all_clean if w not in telling]
        model = ToxicityModel(*settle(marks.used.keys, weights, w[-1], list(forms), clean_words), w[-1])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the word counts of a large sample of labelled texts (``labels.toxic``), and from about
    ``TEXTS_A_CLASS`` texts a class, each of at most ``LONGEST_TRAINING_TEXT`` characters."""
    rows = labelled_sample(docs, labels, "toxic", TEXTS_A_CLASS, LONGEST_TRAINING_TEXT).select(
        "text", "label").collect()
    rows.sort()
    return learn([r.text for r in rows if r.label == 1], [r.text for r in rows if r.label == 0],
                 telling_words(word_counts(docs, labels)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each whole ``text`` (0 to 1; toxic from 0.5).

    Null and empty texts are scored as a blank. Repeated rows get equal scores. A column that is
    already named ``score_col`` is replaced.
    """
    return with_scores(docs, model.scores, score_col)
