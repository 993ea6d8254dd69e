"""Deal vectors to cells around sampled centres, so that only neighbouring cells need to meet."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The centres go to every task, so their number is bounded. Larger cells are cut into blocks.
MOST_CENTRES = 4096
ROWS_AT_ONCE = 1024


def sample_centres(rows: DataFrame, keys: list[str], vector: str, row_id: str, most: int,
                   a_block: int) -> dict[tuple, np.ndarray]:
    """Vectors of ``rows`` to be the centres of cells, by key: about ``a_block`` for each
    ``most`` rows, and ``MOST_CENTRES`` at the most. Keys with up to ``most`` rows have none."""
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most)
    total = large.agg(F.sum("_rows")).first()[0]
    if not total:
        return {}
    picked = (rows.join(large.select(*keys), keys, "left_semi").select(*keys, vector, row_id)
              .orderBy(F.xxhash64(row_id), row_id).limit(min(MOST_CENTRES, math.ceil(a_block * total / most))))
    centres: dict[tuple, list] = {}
    for row in picked.collect():
        centres.setdefault(tuple(row[k] for k in keys), []).append(row[vector])
    return {key: np.array(found, float) for key, found in centres.items()}


def slices(at: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers in steps that keep a matrix of rows by centres small."""
    return (at[i:i + ROWS_AT_ONCE] for i in range(0, len(at), ROWS_AT_ONCE))
