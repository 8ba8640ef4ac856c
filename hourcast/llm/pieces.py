"""Cutting texts into pieces whose tokens don't depend on their neighbours."""

from __future__ import annotations

import re
from collections.abc import Callable

#: A byte-level tokenizer never joins characters across a space that a visible character follows.
_CUT = re.compile(r" (?=\S)")


def pieces(text: str) -> list[str]:
    """The text cut before each such space: ``" ".join`` gives it back.

    The first piece stands as it is; every later one has a leading space that is left out
    here.  Tokens of a piece with its space are the tokens that it has within the text.
    """
    return _CUT.split(text)


class PieceCache(dict):
    """Values of pieces by their text, computed on a miss; it starts over when full."""

    def __init__(self, value: Callable[[str], object], most: int = 500_000, known: dict | None = None):
        super().__init__(known or {})
        self._value, self._most, self._known = value, most, known or {}

    def __missing__(self, piece: str):
        found = self._value(piece)
        if len(piece) <= 64:
            if len(self) >= self._most:
                self.clear()
                self.update(self._known)
            self[piece] = found
        return found
