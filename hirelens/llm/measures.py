"""Counts that describe a text: its words, lines, symbols, letters and repeats."""

from __future__ import annotations

import numpy as np

from hirelens.llm.text_arrays import (
    IS_DIGIT, IS_LOWER, IS_SPACE, IS_UPPER, STARTS_CHARACTER, TextBlock, mix, shingle_hashes,
)

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_IS_ASCII_OTHER = (np.arange(256) < 128) & ~(IS_UPPER | IS_LOWER | IS_DIGIT | IS_SPACE)

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
    "n_digits", "n_punctuation", "n_distinct_words",
)


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes * np.uint64(3) + mix(text.astype(np.uint64) + np.uint64(1)))


def _equal_neighbours(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorting order of ``keys``, and which sorted entries equal the one before."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.concatenate([[False], ranked[1:] == ranked[:-1]])[: len(keys)]


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """Each of ``MEASURES`` for every text of the block.

    Lines are split at line feeds and count if they hold a word; a duplicate
    line equals an earlier one byte for byte.  Repeated words lie in a window
    of three words that the text holds at least twice.
    """
    data, n, words = block.data, len(block), block.words
    inside = ~IS_SPACE[data]
    out = {
        "n_words": words.per_text(n),
        "word_chars": block.counts(inside & STARTS_CHARACTER[data]),
        "n_symbols": block.counts(_IS_SYMBOL[data]),
        "n_digits": block.counts(IS_DIGIT[data]),
        "n_punctuation": block.counts(_IS_ASCII_OTHER[data]),
    }
    lowered = block.lowered
    out["n_upper"] = block.counts(lowered != data)
    out["n_letters"] = block.counts(IS_UPPER[data] | IS_LOWER[data] | (data >= 0xC0))

    lines = block.spans(data != 10)
    seen = np.concatenate([[0], np.cumsum(inside)])
    filled = seen[lines.end] > seen[lines.start]
    order, again = _equal_neighbours(_in_text(block.hashes(lines), lines.text)[filled])
    line_text = lines.text[filled]
    out["n_lines"] = np.bincount(line_text, minlength=n)
    out["n_dup_lines"] = np.bincount(line_text[order][again], minlength=n)

    hashes = block.hashes(words)
    order, again = _equal_neighbours(_in_text(hashes, words.text))
    out["n_distinct_words"] = out["n_words"] - np.bincount(words.text[order][again], minlength=n)

    windows, first = shingle_hashes(hashes, words.text, 3)
    order, again = _equal_neighbours(_in_text(windows, words.text[first]))
    twice = again.copy()
    twice[:-1] |= again[1:]
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[first[order[twice]] + k] = True
    out["n_repeat_words"] = words.per_text(n, covered)
    return out
