"""Passages that repeat themselves: stretches of words with a period, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are the same, at
least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words long, that can't be made
longer on either side.  For each period, a grid of places three periods apart
meets every such run; how far the text agrees with itself one period on, forwards
and backwards from there, gives the run's ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from hirelens.llm.common_prefixes import CommonPrefixes
from hirelens.llm.text_arrays import IS_SPACE, TextBlock, append_columns

MIN_PERIODS = 4
MIN_WORDS = 6
GRID_POINTS = 1 << 20
RUN = StructType([StructField(c, LongType(), False) for c in ("start", "length", "period")])


def _grid(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period), about ``GRID_POINTS`` at a time, for texts of ``size`` words whose first lies at ``first``."""
    most = np.where(size >= MIN_WORDS, size // MIN_PERIODS, 0)
    text = np.repeat(np.arange(len(size)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = (MIN_PERIODS - 1) * period
    points = -((period - size[text]) // step)
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GRID_POINTS, side="right")))
        part = points[at:to]
        row = np.repeat(np.arange(at, to), part)
        k = np.arange(len(row)) - np.repeat(np.cumsum(part) - part, part)
        yield first[text[row]] + k * step[row], period[row]
        at = to


def runs_in(letters: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) by start, then period, of every run in the texts that ``first`` and ``size`` mark.

    After each text, ``letters`` needs a number that occurs nowhere else.
    """
    ahead = behind = None
    found = [np.zeros((0, 3), dtype=np.int64)]
    for i, period in _grid(first, size):
        same = letters[i] == letters[i + period]
        i, period = i[same], period[same]
        if not len(i):
            continue
        if ahead is None:
            ahead, behind = CommonPrefixes(letters), CommonPrefixes(letters[::-1])
        back = behind.lengths(len(letters) - i, len(letters) - i - period)
        end = i + period + ahead.lengths(i, i + period)
        start = i - back
        long = end - start >= np.maximum(MIN_PERIODS * period, MIN_WORDS)
        found.append(_least_periods(np.stack([start, end, period], axis=1)[long]))
    runs = _least_periods(np.concatenate(found))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _least_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch; a multiple of its period is no period of its own."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _kernel(block: TextBlock) -> list[pa.Array]:
    words = block.words
    n_words = words.per_text(len(block))
    length = words.end - words.start
    inside = block.data[~IS_SPACE[block.data]]
    edges = np.append(0, np.cumsum(length))
    spelled = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(inside)])
    ids = spelled.dictionary_encode().indices.to_numpy()
    # One number of its own follows each text.
    letters = np.empty(len(words) + len(block), dtype=np.int64)
    place = np.arange(len(words)) + words.text
    closing = np.cumsum(n_words) + np.arange(len(block))
    letters[place] = ids
    letters[closing] = len(words) + np.arange(len(block))
    runs = runs_in(letters, closing - n_words, n_words)

    start, end, period = runs.T
    text = np.searchsorted(closing, start)
    depth = np.zeros(len(letters) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth)[place] == 0

    fields = [pa.array(x) for x in (start - (closing - n_words)[text], end - start, period)]
    counts = np.append(0, np.cumsum(np.bincount(text, minlength=len(block)))).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays(fields, RUN.names))
    return [listed, _joined(inside, length, words.text, kept, len(block))]


def _joined(inside: np.ndarray, length: np.ndarray, text: np.ndarray, kept: np.ndarray, n_texts: int) -> pa.Array:
    """The kept words of each text with one space between them; ``inside`` holds the bytes of all words."""
    spelled = np.repeat(kept, length)
    length, text = length[kept], text[kept]
    gap = np.append(text[1:] == text[:-1], False)[: len(text)]
    width = length + gap
    ends = np.cumsum(width)
    out = np.full(int(width.sum()), 32, dtype=np.uint8)
    letter = np.ones(len(out), dtype=bool)
    letter[ends[gap] - 1] = False
    out[letter] = inside[spelled]
    edges = np.append(0, np.cumsum(np.bincount(text, weights=width, minlength=n_texts))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(edges), pa.py_buffer(out)).cast(pa.string())


def find_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period) in words by start and period, and ``collapsed``.

    Words are cut at ASCII white space and numbered from 0.  ``collapsed`` is the
    text without the words that lie in a run after its first period, joined by
    single spaces.  A null or blank text has no runs and an empty ``collapsed``.
    ``keep`` names the input columns to return (all by default); input columns of
    the new names are replaced.  Each row is judged alone, repeated rows too.
    """
    fields = [StructField("runs", ArrayType(RUN, False)), StructField("collapsed", StringType())]
    return append_columns(docs, text, fields, _kernel, keep)


def strongest(runs: Column) -> Column:
    """The run with the most periods for its length, the first of equals; null if there is none.  Exact."""
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))
