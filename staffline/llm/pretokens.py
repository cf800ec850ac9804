"""How byte-level BPE tokenizers split texts into pre-tokens."""

from __future__ import annotations

import re

import regex

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = regex.compile(SPLIT)
# A blank between white space, or after it at the end, belongs to a longer run.
_INSIDE_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")

pieces = _PIECES.findall


def units(text: str) -> list[str]:
    """The text cut before blanks, so that no pre-token crosses a cut.

    A plain split is several times faster than the pattern, and most units are
    a word that has been seen before. Texts with a blank inside a run of white
    space are one unit.
    """
    if _INSIDE_RUN.search(text):
        return [text]
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]]


def starts(text: str, at: int = 0):
    return (m.start() for m in _PIECES.finditer(text, at))
