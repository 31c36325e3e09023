"""Token ids of whole texts from a byte-level BPE vocabulary, stored as a file of ranked tokens."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

#: How this kind of vocabulary splits a text before it merges bytes: English endings, then runs of
#: letters, digits or marks with the space before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters encoded in one go.
BLOCK = 1 << 20

_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: White space too long for the splitter's stack. Its last character belongs to what follows.
_LONG_SPACE = re.compile(f"{_SPACE}{{1000,}}(?:\\Z|(?={_SPACE}))")
#: A new token always starts here, whatever stands further left or right.
_BETWEEN_WORDS = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a base64 token and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts of any length. Names of special tokens in a text are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.by_words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.as_one = tiktoken.Encoding("one", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as little-endian unsigned 32-bit numbers."""
        if len(text) < 1000:
            return np.array(self.by_words.encode_ordinary(text), "<u4")
        parts = [np.empty(0, "<u4")]
        done = 0
        for space in _LONG_SPACE.finditer(text):
            parts += self._blocks(text, done, space.start())
            parts.append(np.array(self.as_one.encode_ordinary(space[0]), "<u4"))
            done = space.end()
        return np.concatenate([*parts, *self._blocks(text, done, len(text))])

    def _blocks(self, text: str, begin: int, end: int) -> Iterator[np.ndarray]:
        while begin < end:
            cut = _BETWEEN_WORDS.search(text, begin + BLOCK, end)
            stop = cut.start() if cut else end
            yield np.array(self.by_words.encode_ordinary(text[begin:stop]), "<u4")
            begin = stop
