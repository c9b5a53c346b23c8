"""Remembering the encodings of a text's units.

Byte-level tokenizers attach a blank to the word after it and never merge across that
point. So a text is cut before every blank that a non-blank follows, each distinct unit
is encoded once, and a text is the chain of its units' encodings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: Characters of units remembered per Python worker; the memory starts anew beyond it.
REMEMBERED = 6_000_000

_cut = re.compile(r" (?=\S)").split


class UnitMemory:
    """The encodings that `encode` gives for lists of units, each asked for once."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self.encode, self.known, self.characters = encode, {}, 0

    def of(self, text: str) -> list:
        """The encodings of the text's units, in order."""
        head, *units = _cut(text)
        if self.characters > REMEMBERED:
            self.known.clear()
            self.characters = 0
        if new := list(set(units).difference(self.known)):
            self.known.update(zip(new, self.encode([" " + unit for unit in new]), strict=True))
            self.characters += sum(map(len, new))
        return [*self.encode([head]), *map(self.known.__getitem__, units)]
