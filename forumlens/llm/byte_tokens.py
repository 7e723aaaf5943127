"""Token ids of a byte-level vocabulary, for texts of any length and content."""

from __future__ import annotations

import base64
import re
from functools import cached_property
from typing import NamedTuple

import tiktoken

#: How the vocabulary's texts are split before their bytes are merged.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
         r"""|\s+(?!\S)|\s+""")

# The splitter's stack holds about a million blanks in a row.  Only texts that
# could hold as many are searched for such runs.
LONG_TEXT = 500_000
BLANK_RUN = re.compile(
    "[\t-\r \x85\xa0  -     　]{100000,}")


class Vocabulary(NamedTuple):
    """Lines of a base-64 token and its rank, and the ids of the tokens that
    stand for a whole text such as ``<|endoftext|>`` wherever it occurs."""

    ranks: str
    added: dict[str, int]


def token_bytes(vocabulary: Vocabulary) -> dict[bytes, int]:
    """Every token's bytes and id, without the added tokens."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(str.split, vocabulary.ranks.splitlines())}


class ByteEncoder:
    """Encodes texts.  With no added tokens in the vocabulary, their strings are
    ordinary text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self._added = vocabulary, vocabulary.added
        self._split = self._encoding(SPLIT, vocabulary.added)

    def _encoding(self, pattern: str, added: dict[str, int]) -> tiktoken.Encoding:
        return tiktoken.Encoding("documents", pat_str=pattern, special_tokens=added,
                                 mergeable_ranks=token_bytes(self._vocabulary))

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        """Takes a text as one piece; hardly any corpus needs it."""
        return self._encoding(r"(?s).+", {})

    def ids(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self._split.encode(text, allowed_special="all") if self._added \
                else self._split.encode_ordinary(text)
        names = "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        found: list[int] = []
        for part in re.split(f"({names})", text) if names else [text]:
            found += [self._added[part]] if part in self._added else self._long_ids(part)
        return found

    def _long_ids(self, text: str) -> list[int]:
        """Long blank runs are encoded by themselves.  The last blank of a run
        belongs to the word behind it."""
        found, at = [], 0
        for run in BLANK_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += self._split.encode_ordinary(text[at:run.start()])
            found += self._whole.encode_ordinary(text[run.start():end])
            at = end
        return found + self._split.encode_ordinary(text[at:])
