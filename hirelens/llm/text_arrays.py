"""Vectorised text kernels over Arrow batches.

Texts reach the Python workers as Arrow string columns, whose UTF-8 bytes lie
in one buffer.  The kernels here work on that buffer with NumPy, a bounded
slice of rows at a time, so no Python object is made per word or character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CODES = np.arange(256)
IS_SPACE = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
IS_UPPER = (_CODES >= 65) & (_CODES <= 90)
IS_LOWER = (_CODES >= 97) & (_CODES <= 122)
IS_DIGIT = (_CODES >= 48) & (_CODES <= 57)
IS_LETTER_OR_DIGIT = IS_UPPER | IS_LOWER | IS_DIGIT | (_CODES >= 128)
STARTS_CHARACTER = (_CODES & 0xC0) != 0x80
LOWER = np.where(IS_UPPER, _CODES + 32, _CODES).astype(np.uint8)


def quoted(name: str) -> F.Column:
    """The top-level column ``name``, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of products serve as hashes."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _MULTIPLIER, dtype=np.uint64))


_SHORT_POWERS = _powers(1 << 12)


@dataclass
class Spans:
    """Non-empty byte ranges of a block in text order, each inside one text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def per_text(self, n_texts: int, chosen: np.ndarray | None = None) -> np.ndarray:
        """Number of spans of each text, or of those that ``chosen`` marks."""
        return np.bincount(self.text if chosen is None else self.text[chosen], minlength=n_texts).astype(np.int64)


class TextBlock:
    """Some consecutive texts: their bytes, and where each one begins and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self, marks: np.ndarray) -> np.ndarray:
        """Number of marked bytes of each text."""
        edges = self.offsets.tolist()
        counts = (np.count_nonzero(marks[a:b]) for a, b in zip(edges, edges[1:]))
        return np.fromiter(counts, dtype=np.int64, count=len(self))

    def spans(self, inside: np.ndarray) -> Spans:
        """Longest runs of marked bytes; a run ends where its text ends."""
        first = inside.copy()
        last = inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(first)
        return Spans(start, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, start, side="right") - 1)

    @cached_property
    def words(self) -> Spans:
        """Runs of bytes other than ASCII white space."""
        return self.spans(~IS_SPACE[self.data])

    @cached_property
    def lowered(self) -> np.ndarray:
        """The bytes with A-Z and the Latin-1 capitals in lower case."""
        low = LOWER[self.data]
        after_c3 = np.flatnonzero(self.data[:-1] == 0xC3) + 1
        second = low[after_c3]
        capital = (second >= 0x80) & (second <= 0x9E) & (second != 0x97)
        low[after_c3[capital]] += 0x20
        return low

    def hashes(self, spans: Spans, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        if not len(spans):
            return np.zeros(0, dtype=np.uint64)
        data = self.data if data is None else data
        length = spans.end - spans.start
        ends = np.cumsum(length)
        begins = ends - length
        place = np.arange(ends[-1]) - np.repeat(begins, length)
        values = data[place + np.repeat(spans.start, length)].astype(np.uint64)
        values += np.uint64(1)
        longest = int(length.max())
        values *= (_SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest))[place]
        return mix(np.add.reduceat(values, begins) + length.astype(np.uint64))


def text_blocks(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``max_bytes``; each has at least one text.  Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield TextBlock(data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to


def shingle_hashes(word_hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one text, and the index of each one's first word."""
    if len(word_hashes) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    last = len(word_hashes) - n + 1
    first = np.flatnonzero(text[:last] == text[n - 1:])
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(n):
        total = total * _MULTIPLIER + word_hashes[first + k]
    return mix(total), first


def append_columns(
    df: DataFrame,
    text: str,
    fields: list[StructField],
    kernel: Callable[[TextBlock], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with columns that ``kernel`` computes from the texts of column ``text``.

    ``kernel`` gets a block of texts and returns one array per field.
    ``keep`` names the input columns to return (all by default).  A new column
    replaces an input column of the same name.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([df.schema[c] for c in kept] + fields)
    at = kept.index(text) if text in kept else len(kept)
    source = df.select(*[quoted(c) for c in kept], *([] if at < len(kept) else [quoted(text)]))
    names = schema.names
    types = [f.dataType for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        arrow_types = [to_arrow_type(t) for t in types]
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [[pa.array(x, type=t) for x, t in zip(kernel(block), arrow_types, strict=True)]
                     for block in text_blocks(batch.column(at))]
            made = [pa.concat_arrays(x) for x in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + made, names=names)

    return source.mapInArrow(run, schema)
