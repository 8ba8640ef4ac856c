"""Byte-level BPE definitions (``tokenizer.json``) as token bytes and a fast encoder."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

from hourcast.llm.bpe import PATTERN


def _letters() -> dict[str, int]:
    """The letter that stands for each byte: visible Latin-1 characters for themselves, others from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE whose ids follow the order of its merges.

    ``ordinary`` takes the strings of special tokens as plain text; ``encode`` takes them as
    those tokens, as the tokenizers library does by default.  Ids are that library's.
    """

    def __init__(self, definition: str):
        model, letters = json.loads(definition), _letters()
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        vocab = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in added}
        merged = [model["model"]["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this tokenizer don't follow the order of its merges")
        self._bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocab, special_tokens={})
        self._special, self._exact = list(added), Tokenizer.from_str(definition)
        #: Bytes of each id.
        self.tokens = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in added.items()}

    def ordinary(self, text: str) -> list[int]:
        return self._bpe.encode_ordinary(text)

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self._special):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self.ordinary(text)


@lru_cache(maxsize=2)
def byte_level(definition: str) -> ByteLevel:
    """The tokenizer of a definition, built once in each worker."""
    return ByteLevel(definition)
