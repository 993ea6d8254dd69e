"""Language identification: multinomial naive Bayes over hashed character n-grams.

The n-grams of one to three letters of a text, word ends included, fall into
hashed buckets. Learning counts the buckets of each language, in Spark, over all texts whose
language is known. What reaches the driver is one table of languages by buckets, however many
texts there are. Its log-probabilities are broadcast. A text's score for each language
is the product of its sparse bucket counts with that table.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
LONGEST = 3
SMOOTHING = 0.1
PIECE_CHARS = 1 << 20
CHARACTERS = 0x32400  # no script has letters beyond
UNKNOWN = "und"
MIXER = np.uint64(0x9E3779B97F4A7C15)


class NGrams:
    """Counts the n-gram buckets of texts. Build it inside a task: it holds a table of all characters."""

    def __init__(self):
        # 2 for letters, 1 for the marks that scripts put on them, 0 for what parts words.
        kinds = (unicodedata.category(chr(i))[0] for i in range(CHARACTERS))
        self.kinds = np.fromiter(({"L": 2, "M": 1}.get(k, 0) for k in kinds), np.uint8, CHARACTERS)
        self.kinds[-1] = 0

    def buckets(self, text: str) -> np.ndarray:
        """The bucket of every n-gram of a text without regard to case; none if it has no letter."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[np.minimum(codes, CHARACTERS - 1)]
        if not (kinds == 2).any():
            return np.zeros(0, np.int64)
        codes = np.where(kinds > 0, codes, 0).astype(np.uint64)
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
        codes = codes[np.r_[True, (codes[1:] > 0) | (codes[:-1] > 0)]]
        found, gram = [], codes
        for n in range(1, LONGEST + 1):
            found.append((gram * MIXER) >> np.uint64(48))
            gram = (gram[:-1] << np.uint64(21)) | codes[n:]
        return np.concatenate(found).astype(np.int64)

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that come in a text, and how often. Long texts are read in pieces, so
        memory is bounded; n-grams across the cuts are split, and a bucket comes once a piece."""
        pieces = [np.unique(self.buckets(text[at:at + PIECE_CHARS]), return_counts=True)
                  for at in range(0, max(len(text), 1), PIECE_CHARS)]
        return tuple(np.concatenate(x) for x in zip(*pieces))


class LanguageModel:
    """The languages, their log-probabilities per bucket (buckets by languages), and their log-shares."""

    def __init__(self, languages: list[str], table: np.ndarray, shares: np.ndarray):
        self.languages, self.table, self.shares = languages, table, shares

    def predict(self, present: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The likeliest language and its probability, from the buckets that come in a text.
        Equal ones go to the first by name."""
        if not len(present) or not self.languages:
            return UNKNOWN, 0.0
        total = counts @ self.table[present] + self.shares
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(docs: DataFrame, lang_col: str = "lang") -> LanguageModel:
    """Learn from every ``text`` with a language.

    Rows whose language is null and texts without letters teach nothing. Repeated rows count
    each time. Without any row left the model knows no language.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams, seen = NGrams(), {}
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                present, counts = ngrams.counts(text)
                if len(present):
                    if lang not in seen:
                        seen[lang] = np.zeros(BUCKETS + 1, np.int64)
                    np.add.at(seen[lang], present, counts)
                    seen[lang][-1] += 1  # the last place counts the texts
        for lang, total in seen.items():
            places = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": places, "n": total[places]})

    known = docs.where(F.col(lang_col).isNotNull() & F.col("text").isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), "text")
    found = (known.mapInPandas(counted, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = found["lang"].combine_chunks().dictionary_encode()
    languages = names.dictionary.to_pylist()
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[found["bucket"].to_numpy(), names.indices.to_numpy()] = found["n"].to_numpy()
    order = sorted(range(len(languages)), key=languages.__getitem__)
    grams = counts[:-1, order] + SMOOTHING
    return LanguageModel([languages[i] for i in order], np.log(grams / grams.sum(0)).astype(np.float32),
                         np.log(counts[-1, order] / max(counts[-1].sum(), 1)))


def identify_languages(docs: DataFrame, model: LanguageModel, lang_col: str = "lang_pred",
                       score_col: str = "score") -> DataFrame:
    """``docs`` with the language of each whole ``text`` and its probability among those learned.

    Null texts and texts without any letter get ``UNKNOWN`` and a score of 0. Columns that
    already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"{lang_col} string, {score_col} double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ngrams = NGrams()
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(*ngrams.counts(t)) for t in texts],
                               columns=[lang_col, score_col])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (lang_col, score_col)]
    found = identified(F.coalesce("text", F.lit(""))).alias("_found")
    return docs.select(*kept, found).select(*kept, f"_found.{lang_col}", f"_found.{score_col}")
