"""Text quality: a generalised additive model with pairwise interactions.

Every feature of a text falls into a bin, and the model is a lookup table of
scores per feature and per pair of features. The tables are learned by cyclic
boosting: one shallow tree on one feature at a time, round after round, and then
likewise on the pairs that explain most of what is left. A text's score is the sum
of its bins.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.llm.labelled import labelled_sample
from areatally.llm.scoring import with_scores

TEXTS_A_CLASS = 8000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
CYCLES = 60
RATE = 0.15
SMOOTHING = 5.0

FEATURES = ("characters", "words", "word_length", "capitals", "digits", "symbols", "marks", "spaces",
            "distinct_words", "commonest_word", "line_length", "distinct_lines", "word_runs")
_BYTE_KINDS = np.zeros((256, 6))
for _i in range(256):
    _c = chr(_i)
    _kind = (0 if "A" <= _c <= "Z" else 1 if _c.isdigit() and _i < 128 else 2 if _c in ".,;:?'\"()-"
             else 3 if _c.isspace() and _i < 128 else 4 if 32 < _i < 127 and not _c.isalpha() else 5)
    _BYTE_KINDS[_i, _kind] = 1


def features(text: str) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all are zero for a blank one."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    capitals, digits, marks, spaces, symbols, _ = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_KINDS / len(data))
    seen, lines = Counter(words), data.split(b"\n")
    runs = sum(map(bytes.__eq__, words, words[1:]))
    return [np.log(len(data)), np.log(len(words)), len(data) / len(words), capitals, digits, symbols, marks,
            spaces, len(seen) / len(words), max(seen.values()) / len(words), np.log(len(data) / len(lines)),
            len(set(lines)) / len(lines), runs / len(words)]


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of bins with gradient and curvature sums."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = (left_g**2 / (left_h + SMOOTHING) + right_g**2 / (right_h + SMOOTHING)
            - g.sum()**2 / (h.sum() + SMOOTHING))
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return g.sum() / (h.sum() + SMOOTHING)


def shallow_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values per bin of a tree with two levels of cuts."""
    out = np.empty(len(g))
    _, cut = _best_cut(g, h)
    for a, b in ((0, cut), (cut, len(g))):
        if a < b:
            gain, inner = _best_cut(g[a:b], h[a:b])
            for c, d in ((a, a + inner), (a + inner, b)) if gain > 0 else ((a, b),):
                out[c:d] = _leaf(g[c:d], h[c:d]) if c < d else 0
    return out


def pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts a grid of bins along one axis and then
    each side along the other."""
    best = (-np.inf, np.zeros_like(g))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for cut in range(1, len(a)):
            gain, out = 0.0, np.empty_like(a)
            for part in (slice(0, cut), slice(cut, None)):
                x, y = a[part].sum(0), b[part].sum(0)
                inner, at = _best_cut(x, y)
                gain += inner + x.sum()**2 / (y.sum() + SMOOTHING)
                out[part, :at], out[part, at:] = _leaf(x[:at], y[:at]), _leaf(x[at:], y[at:])
            if gain > best[0]:
                best = (gain, out.T if turned else out)
    return best


class QualityModel:
    """Bin edges, a table per feature, a table per chosen pair, and a base score."""

    def __init__(self, edges, tables, pair_edges, pairs, base: float):
        self.edges, self.tables, self.pair_edges, self.pairs, self.base = edges, tables, pair_edges, pairs, base

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality of each text."""
        x = np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], x[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def learn(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> QualityModel:
    """Fit the model to feature rows. Without rows, or with rows of one class only,
    every text gets about the share of good rows (none: one half)."""
    share = ((good * weight).sum() + 0.5) / (weight.sum() + 1)
    base = float(np.log(share / (1 - share)))
    n = len(FEATURES)
    if not len(x):
        x = np.zeros((0, n))
    cuts = [[np.unique(np.quantile(c, np.linspace(0, 1, k + 1)[1:-1])) if len(c) else np.zeros(0)
             for c in x.T] for k in (BINS, PAIR_BINS)]
    bins, pair_bins = ([np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)] for edges in cuts)
    tables, pairs, total = [np.zeros(len(e) + 1) for e in cuts[0]], {}, np.full(len(x), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return (good - p) * weight, p * (1 - p) * weight

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(cuts[1][i]) + 1, len(cuts[1][j]) + 1
        return np.bincount(pair_bins[i] * shape[1] + pair_bins[j], values, shape[0] * shape[1]).reshape(shape)

    for _ in range(CYCLES if len(x) else 0):
        for table, own in zip(tables, bins):
            g, h = slopes()
            step = RATE * shallow_tree(*(np.bincount(own, v, len(table)) for v in (g, h)))
            table += step
            total += step[own]
    if len(x):
        g, h = slopes()
        gains = {p: pair_tree(grid(*p, g), grid(*p, h))[0] for p in combinations(range(n), 2)}
        pairs = {p: np.zeros_like(grid(*p, g)) for p in sorted(gains, key=gains.get)[-PAIRS:]}
    for _ in range(CYCLES // 2 if len(x) else 0):
        for (i, j), table in pairs.items():
            g, h = slopes()
            step = RATE * pair_tree(grid(i, j, g), grid(i, j, h))[1]
            table += step
            total += step[pair_bins[i], pair_bins[j]]
    return QualityModel(cuts[0], tables, cuts[1], pairs, base)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from at most about ``TEXTS_A_CLASS`` texts a class (``labels.quality``).
    Only their features reach the driver."""

    @F.udf("array<double>", useArrow=True)
    def described(text: str) -> list[float]:
        return [float(v) for v in features(text)]

    rows = (labelled_sample(docs, labels, "quality", TEXTS_A_CLASS)
            .select(described("text").alias("x"), "label", "weight").collect())
    rows.sort()
    return learn(np.array([r.x for r in rows]), np.array([r.label for r in rows], float),
                 np.array([r.weight for r in rows], float))


def score_quality(docs: DataFrame, model: QualityModel, score_col: str = "quality") -> DataFrame:
    """``docs`` with the quality of each whole ``text`` (0 to 1, higher is better).

    Null, empty and blank texts get one common score. Repeated rows get equal scores. A
    column that is already named ``score_col`` is replaced.
    """
    return with_scores(docs, model.scores, score_col)
