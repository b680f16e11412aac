"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

#: Where byte-level vocabularies cut a text before they merge bytes.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, characters from 256 on for the other bytes.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """Id of each byte string in a byte-level vocabulary file, special tokens left out."""
    with open(path, encoding="utf-8") as f:
        entries = json.load(f)["model"]["vocab"]
    byte = byte_characters()
    return {bytes(map(byte.__getitem__, token)): i for token, i in entries.items()}


class ByteLevelIds:
    """Encodes texts to little-endian unsigned 32-bit ids.

    The vocabulary must number its entries in the order of their merges, as such files do. Strings
    of special tokens count as ordinary text. Nothing is remembered from text to text, so memory
    depends only on the texts at hand.
    """

    def __init__(self, path: str):
        self.encoding = tiktoken.Encoding(path, pat_str=UNITS, mergeable_ranks=byte_vocabulary(path), special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(array("I", self.encoding.encode_ordinary(text)), np.uint32).astype("<u4", copy=False)

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [self.ids(t).tobytes() for t in texts]


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteLevelIds:
    """The encoder of a vocabulary file, kept by a Python worker from task to task."""
    return ByteLevelIds(path)
