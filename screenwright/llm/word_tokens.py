"""Token ids by vocabularies that drop white space and mark where words end."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from screenwright.llm.tables import texts_of

_TEXTS_AT_ONCE = 1000
# Texts of these characters alone are the same after Unicode normalisation, change to lower case
# letter by letter, and have no white space, digits or letters that the two libraries see differently.
_PLAIN = re.compile(r"[\t-\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u024f]*").fullmatch
# Their words other than runs of letters: endings after an apostrophe, single digits, and runs of signs.
_SIGNS = r"""'(?:[stmdSTMD]|[rR][eE]|[vV][eE]|[lL][lL])|[0-9]|[!-/:-@\[-`{-~¡-©«-±´¶-¸»¿×÷]+"""


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabularies of this family: printable ones for
    themselves, all others for the next characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class WordTokens:
    """Encodes texts as the tokenizer with this JSON ``definition`` does.

    Most texts take a faster way to the same ids. Each word gets a space as its last byte, which
    stands for the mark of a word's end. Joining that mark to the word's last letter comes before
    all merges of the vocabulary, and these follow in their own order.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model, letters = json.loads(definition)["model"], _byte_letters()
        end = model["end_of_word_suffix"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokens = [*letters, *(c + end for c in letters), *merged]
        raw = [bytes(map(letters.__getitem__, t.removesuffix(end))) + b" " * t.endswith(end) for t in tokens]
        ranks: dict[bytes, int] = {}
        for token in raw:
            ranks.setdefault(token, len(ranks))
        ids = dict(zip(raw, map(model["vocab"].__getitem__, tokens)))
        self.ids = np.array([ids[token] for token in ranks], dtype=np.uint32)
        self.words = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        marked = pc.replace_substring_regex(texts, _SIGNS, r" \0 ")
        for text, words in zip(texts.to_pylist(), marked.to_pylist()):
            if _PLAIN(text) and not any(s in text for s in self.special):
                words = " ".join(words.lower().split()) + " "
                yield self.ids[self.words.encode_to_numpy(words, disallowed_special=())]
            else:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def _tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def word_token_ids(docs: DataFrame, definition: str, end_id: int, dtype: str = "<u4") -> DataFrame:
    """``doc_id`` and ``token_ids`` (numbers of NumPy type ``dtype``) of every document.

    ``definition`` is the tokenizer's JSON text. ``end_id`` closes each document and is all that a
    NULL or empty text has.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _tokens(definition), np.array([end_id], dtype=dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([ids.astype(dtype).tobytes() + end
                                               for ids in tokens.encode(part["text"])], pa.binary())],
                    names=["doc_id", "token_ids"])

    return texts_of(docs).mapInArrow(encode, "doc_id long, token_ids binary")
