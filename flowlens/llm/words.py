"""Words of a batch as numbers, tokenized once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

#: Distinct words a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 1_000_000


class WordTable:
    """Numbers distinct words and remembers each one's tokens.

    ``encode`` turns a list of new words into one list of token ids per word.
    A number stays valid until the next call of :meth:`numbers`.
    """

    def __init__(self, encode: Callable[[list], list[list[int]]]) -> None:
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict = {}
        self.flat = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def numbers(self, words: list) -> np.ndarray:
        """One number per word, equal for equal words."""
        if len(self.known) > REMEMBERED:
            self._forget()
        if new := list(set(words).difference(self.known)):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            tokens = self.encode(new)
            lengths = np.fromiter(map(len, tokens), np.int64, len(new))
            self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            flat = np.fromiter(chain.from_iterable(tokens), np.int32, int(lengths.sum()))
            self.flat = np.concatenate((self.flat, flat))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """The tokens of the numbered words, one word after another."""
        return self.flat[spread(self.starts[numbers], self.lengths[numbers])]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length`` of every pair, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def bounds(counts: Iterable[int]) -> list[int]:
    """0 and the running totals of ``counts``."""
    return np.concatenate(([0], np.cumsum(np.fromiter(counts, np.int64)))).tolist()
