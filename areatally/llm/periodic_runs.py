"""Periodic runs: stretches of a text that repeat a passage of words over and over.

A run is a longest stretch of words with smallest period ``q`` that spans at least
``MIN_REPEATS`` periods and ``MIN_WORDS`` words. Short periods are found by comparing all words with
those ``q`` places on. Longer ones would need as many comparisons as there are
periods, so they are found by minimizers at growing scales. At a scale of ``s`` words, every window
of ``s`` blocks of ``s`` words marks its smallest block. Inside a run, windows one period
apart hold the same blocks, so they mark the same block one period apart. Each such pair
seeds a run, which is then extended word by word in both directions.

A scale ``s`` finds the periods of over ``s / 1.5`` up to ``s`` words. That is exact, not a matter of
chance: the two windows together span ``2 * s - 1 + q`` words, which a run of ``4 * q`` always holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
SHORT_PERIODS = 8
WORDS_AT_ONCE = 1 << 17
MIXER = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _over_windows(best: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every window of ``size`` values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values, reach = best(values[:-step], values[step:]), reach + step
    return values


def _repeats(words: np.ndarray, start: int, end: int, period: int) -> bool:
    return bool((words[start:end - period] == words[start + period:end]).all())


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal those a period later."""
    total, size = 0, 64
    while True:
        near = words[at:at + size] if step > 0 else words[max(at - size + 1, 0):at + 1][::-1]
        far = (words[at + period:at + period + size] if step > 0
               else words[max(at - size + 1, 0) + period:at + period + 1][::-1])
        same = near[:len(far)] == far
        if not same.all():
            return total + int(same.argmin())
        total, at = total + len(same), at + step * len(same)
        if len(same) < size:
            return total
        size *= 2


def _seeds(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places and periods of likely runs with periods over ``SHORT_PERIODS``."""
    ends = np.cumsum(lengths)
    below, scale, names, power = SHORT_PERIODS, SHORT_PERIODS * 3 // 2, words, 1
    while True:
        # Texts come longest first, and those too short for this scale are left out.
        long_enough = np.searchsorted(-lengths, -MIN_REPEATS * (below + 1), "right")
        if not long_enough:
            return
        end = ends[long_enough - 1]
        while 2 * power <= scale:  # numbers the different blocks of twice as many words
            names = names[:end]
            names = pd.factorize((names[:-power] << 32) | names[power:])[0]
            power *= 2
        last = scale - power
        blocks = (names[:end - scale + 1] << 32) | names[last:end - scale + 1 + last]
        order = blocks.astype(np.uint64) * MIXER  # different for different blocks, and in no order
        if len(order) >= scale:
            least = _over_windows(np.minimum, order, scale)
            least = np.pad(least, scale - 1)
            marked = np.flatnonzero(_over_windows(np.maximum, least, scale) == order)
            marked = marked[np.argsort(order[marked], kind="stable")]
            period = np.diff(marked)
            pair = (order[marked[1:]] == order[marked[:-1]]) & (period > below) & (period <= scale)
            places, periods = marked[:-1][pair], period[pair]
            by_period = np.lexsort((places, periods))
            places, periods = places[by_period], periods[by_period]
            # Of a chain of pairs one period apart the first stands for all.
            first = np.r_[True, (np.diff(places) != periods[1:]) | (np.diff(periods) != 0)][:len(places)]
            yield from zip(places[first].tolist(), periods[first].tolist())
        below, scale = scale, scale * 3 // 2


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs, as (start, end, period) in order, of texts that lie one after the other.

    ``words`` holds a number per word and after each text one that comes nowhere else;
    ``lengths`` the texts' words with that number, longest first.
    """
    found = set()
    for period in range(1, SHORT_PERIODS + 1):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(MIN_WORDS, MIN_REPEATS * period)
        found.update((s, e, period) for s, e in zip(start[long].tolist(), end[long].tolist()))
    for at, period in _seeds(words, lengths):
        start = at + 1 - _reach(words, at, period, -1)
        end = at + period + _reach(words, at, period, 1)
        if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
            found.add((start, end, period))
    # A stretch of several periods with a smaller one as well has one that divides the period.
    return sorted((s, e, q) for s, e, q in found if not any(
        q % d == 0 and _repeats(words, s, e, q // d) for d in _primes(q)))


def _primes(n: int) -> Iterator[int]:
    d = 2
    while d * d <= n:
        if n % d == 0:
            yield d
            while n % d == 0:
                n //= d
        d += 1
    if n > 1:
        yield n


def collapse_texts(texts: list[str]) -> list[tuple[list[dict], str]]:
    """For each text its runs and what is left when each run keeps its first period only."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    by_length = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    number = defaultdict(count(len(texts)).__next__)
    parts = []
    for i in by_length:
        parts += [np.fromiter(map(number.__getitem__, split[i]), np.int64, len(split[i])), [i]]
    lengths = np.array([len(split[i]) + 1 for i in by_length])
    starts = np.cumsum(lengths) - lengths
    runs, repeats = defaultdict(list), defaultdict(list)
    for start, end, period in find_runs(np.concatenate(parts).astype(np.int64), lengths):
        k = int(np.searchsorted(starts, start, "right")) - 1
        at = start - int(starts[k])
        runs[by_length[k]].append({"start": at, "length": end - start, "period": period})
        repeats[by_length[k]].append((at + period, at + end - start))
    out = []
    for i, words in enumerate(split):
        kept, at = [], 0
        for start, end in sorted(repeats[i]):
            kept += words[at:start]
            at = max(at, end)
        out.append((runs[i], b" ".join(kept + words[at:]).decode("utf-8", "surrogatepass")))
    return out


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every text's periodic runs and collapse them: ``id_col``, ``runs`` and ``collapsed``.

    Words are what ASCII white space parts. ``runs`` holds start, length and period in words, by
    start, then period. ``collapsed`` is the text without the words that lie in a run after
    its first period, joined by single spaces. Null, empty and blank texts have no runs and collapse
    to an empty text. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pa.compute.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:  # about as many words at once, whatever the texts' lengths
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + 6 * WORDS_AT_ONCE)))
                part = batch.slice(at, end - at)
                runs, texts = zip(*collapse_texts(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, RUN_TYPE), pa.array(texts)],
                                                 ["_id", "runs", "collapsed"])
                at = end

    return (rows.mapInArrow(collapsed, f"_id {kind}, runs {RUNS}, collapsed string")
            .withColumnRenamed("_id", id_col))


RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
