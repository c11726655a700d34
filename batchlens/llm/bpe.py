"""Byte-level BPE of whole texts from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

# The word pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file: printable
    Latin-1 characters stand for themselves, the other bytes for U+0100 onwards."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Token ids of a text; ``spec`` is the content of a ``tokenizers`` JSON file with a
    byte-level BPE model.  Special tokens written in a text become their own ids, as
    ``tokenizers`` encodes them."""

    def __init__(self, spec: str) -> None:
        loaded = json.loads(spec)
        special = {t["content"]: t["id"] for t in loaded.get("added_tokens", []) if t.get("special")}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in loaded["model"]["vocab"].items() if token not in special}
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids as little-endian unsigned 32-bit numbers."""
        ids = self._encoding.encode(text, allowed_special="all") if self._special.search(text) else self._encoding.encode_ordinary(text)
        return np.array(ids, dtype="<u4")
