"""Add a column that a Python function computes from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scores(docs: DataFrame, score: Callable[[list[str]], Sequence[float]], name: str) -> DataFrame:
    """``docs`` with ``name``: ``score`` of each ``text`` (null: of an empty text)."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score(texts.tolist()), dtype=float)

    return docs.withColumn(name, scored(F.coalesce("text", F.lit(""))))
