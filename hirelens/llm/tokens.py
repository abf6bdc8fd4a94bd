"""Tokenizer files turned into fast encoders on the executors."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The split pattern and the printable stand-ins for bytes of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

LONG_TEXT = 500_000


def _byte_ranks(vocabulary: dict[str, int], special: set[str]) -> dict[bytes, int]:
    others = sorted(set(range(256)) - set(_PRINTABLE))
    to_byte = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class Encoder:
    """Texts to token ids, equal to those of the ``tokenizers`` library without added special tokens.

    Byte-level BPE vocabularies run on ``tiktoken``, which merges several times
    faster.  Texts with a special token's string, very long texts and other
    kinds of tokenizer go to ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        content = json.loads(definition)
        self.special = [t["content"] for t in content.get("added_tokens", [])]
        splitter, model = content.get("pre_tokenizer") or {}, content["model"]
        self.fast = None
        if (model.get("type", "BPE") == "BPE" and not content.get("normalizer") and splitter.get("type") == "ByteLevel"
                and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
                and not model.get("dropout") and not model.get("ignore_merges")):
            ranks = _byte_ranks(model["vocab"], set(self.special))
            self.fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> array:
        """Token ids as an array of unsigned 16- or 32-bit integers, as the vocabulary needs."""
        if self.fast and len(text) < LONG_TEXT and not any(s in text for s in self.special):
            return array(self.code, self.fast.encode_ordinary(text))
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer file's content; Python workers keep it between tasks."""
    return Encoder(definition)
