"""Byte-level BPE token ids from a public vocabulary file, cached word by word."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"

# The pre-token pattern that belongs to the vocabulary file.
PRE_TOKEN_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                     r"""|\s+(?!\S)|\s+""")

# The vocabulary's one special token, numbered after all others.
END_OF_TEXT = "<|endoftext|>"

# Words kept per Python worker; each takes about 200 bytes.
CACHED_WORDS = 100_000

_SPACE_RUN = re.compile(r" \s")


def default_ranks_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Encoder:
    """Encodes texts to unsigned little-endian 32-bit ids.

    No pre-token holds a space after another character, so where every space is
    followed by a visible character each word has the same ids in any text.
    Other texts are encoded whole. ``END_OF_TEXT`` in a text gives its special token; only
    ``ids_of`` reads it as ordinary text.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding("corpus", pat_str=PRE_TOKEN_PATTERN,
                                           mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._words = _Words(self.encode_whole)
        self.ids_of = self._encoding.encode_ordinary
        self.tokens = dict(zip(ranks.values(), ranks))

    def encode_whole(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self._words.__getitem__, rest))


class _Words(dict):
    """Ids of words that follow a space, computed on first use."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(word) > 100:
            return self._encode(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode(" " + word)
        return ids


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    return Encoder(ranks_path)
