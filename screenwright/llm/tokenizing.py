"""Token ids of texts by a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE vocabularies of this family cut a text into pre-tokens.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id from the contents of a rank file (one base64 token and id per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks),
                             special_tokens=dict(special))


class TokenIds:
    """Encodes texts in a task. It carries the rank file's contents (under 1 MB), so executors
    need no copy of the file, and each worker process builds the encoding once."""

    def __init__(self, ranks: bytes, special_tokens: Mapping[str, int] | None = None):
        self.ranks = ranks
        self.special = tuple(sorted((special_tokens or {}).items()))

    def encoder(self):
        """A function from a text to its ids as a ``uint32`` array."""
        encoding = _encoding(self.ranks, self.special)
        allowed = {name for name, _ in self.special}

        def encode(text: str) -> np.ndarray:
            return encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

        return encode
