"""Document fingerprints by winnowing.

A text is cut into tokens (words, long ones in pieces), every run of ``GRAM``
tokens is hashed, and of every ``WINDOW`` consecutive hashes the smallest is
kept, the rightmost on ties.  Two texts that share a run of
``GRAM + WINDOW - 1`` tokens therefore share a kept hash, and its position
tells where.  Scripts that put no spaces between words, and very long runs of
other characters, have a token of 8 characters at every position, so it does
not matter where in them a shared passage starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
# Scripts written without spaces between words: Thai to Myanmar, Khmer, Balinese, kana, Han and Yi, Javanese.  Ranges are
# much cheaper to test than script names.
_UNSPACED = (r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{1B00}-\x{1B7F}\x{3040}-\x{312F}\x{3400}-\x{A4CF}\x{A980}-\x{A9DF}"
             r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}")
_OTHER = rf"[^\s{_UNSPACED}]"
# Group 1 is the token; the match is what the next token starts after.
TOKEN = rf"(?=(\S{{1,8}}))(?:{_OTHER}(?:(?={_OTHER}{{32}})|(?<={_OTHER}{{33}}))|{_OTHER}{{1,8}}|\S)"
# A kept entry has 32 bits of hash above 31 bits of position; positions count down, so that the least entry lies rightmost.
_PLACES = (1 << 31) - 1


def _ahead(by: int) -> Callable[[Column], Column]:
    """For an array: the smaller of each value and the one ``by`` places on."""
    return lambda values: F.transform(values, lambda x, i: F.least(x, F.get(values, i + by)))


def winnow(text: Column) -> Column:
    """Kept entries of a text in text order, as an array of longs; null or blank texts have none.

    A text with fewer than ``GRAM`` tokens is one run.
    """
    # Runs are hashed from their halves, which the runs around them share.
    halves = lambda tokens: F.transform(tokens, lambda t, i: F.xxhash64(t, F.get(tokens, i + 1)))
    entry = lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 32), 31).bitwiseOR(F.lit(_PLACES) - i)
    runs = lambda pairs: F.transform(
        F.slice(pairs, 1, F.greatest(F.size(pairs) - (GRAM - 1), F.lit(1))),
        lambda p, i: entry(F.xxhash64(p, F.get(pairs, i + GRAM // 2)), i))

    def least_in_windows(entries: Column) -> Column:
        found, width = entries, 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            found = _let(found, _ahead(step))
            width += step
        whole = F.greatest(F.size(entries) - (WINDOW - 1), F.lit(1))
        return F.array_distinct(F.slice(found, 1, whole))

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(1))
    return _let(_let(_let(tokens, halves), runs), least_in_windows)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hashes_of(entries: Column) -> Column:
    """The distinct hashes of a fingerprint, as an array of 32-bit integers."""
    return F.array_distinct(F.transform(entries, lambda e: (F.shiftrightunsigned(e, 31) - (1 << 31)).cast("int")))


def as_text(entries: Column) -> Column:
    """The fingerprint in writing: its entries in hexadecimal, hash before position."""
    return F.array_join(F.transform(entries, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, as from ``hashes_of``, 0 to 1; two empty ones are alike."""
    def share(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        both = F.size(F.array_intersect(x, y))
        either = F.size(x) + F.size(y) - both
        return F.when(either > 0, both / either).otherwise(F.lit(1.0))

    return _let(F.struct(a.alias("x"), b.alias("y")), share)
