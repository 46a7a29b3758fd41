"""Byte-pair merging of short strings, and which tokens may stand side by side.

Merging never looks beyond a boundary that it does not cross. A sequence of tokens is therefore the encoding of its
text exactly if each pair of neighbours is the encoding of the pair's own text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import AnyStr

#: Neighbour tests remembered before they are made anew.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD) for b in range(256)]
    return [chr(b) if seen[b] else chr(256 + b - sum(seen[:b])) for b in range(256)]



class Neighbours(dict):
    """``neighbours[left, right]``: whether the token ``right`` may follow ``left`` (empty: the text's start)."""

    def __init__(self, rank: Callable[[AnyStr, AnyStr], float | None]):
        self.rank = rank

    def __missing__(self, pair: tuple[AnyStr, AnyStr]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        left, right = pair
        self[pair] = fit = self.merge(left + right) == ([left, right] if left else [right])
        return fit

    def merge(self, text: AnyStr) -> list[AnyStr]:
        """The tokens of a short text: the neighbours of lowest rank are joined first, from the left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        ranks = [self.rank(a, b) for a, b in zip(parts, parts[1:], strict=False)]
        while found := [x for x in ranks if x is not None]:
            at = ranks.index(min(found))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.rank(parts[at - 1], parts[at])
            if at < len(ranks):
                ranks[at] = self.rank(parts[at], parts[at + 1])
        return parts
