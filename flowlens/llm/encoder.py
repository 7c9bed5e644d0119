"""Token ids of whole texts, tokenizing each distinct word once."""

from __future__ import annotations

import os
import re

import numpy as np

#: White space joins the word after it: no token of a byte-level vocabulary spans a word and the space behind it.
WITH_SPACE = re.compile(r"\s*\S+|\s+")
#: White space to Python, but not to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Most words: Latin letters, then punctuation.  Both vocabularies tokenize the groups one by one.
PLAIN = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words and groups a worker remembers; bounds its memory, not the result.
REMEMBERED_WORDS, REMEMBERED_GROUPS = 500_000, 700_000


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens.

    The result equals encoding each text in one piece.  ``drops_space`` says
    that the vocabulary ignores white space, so that words stand alone.
    """

    def __init__(self, tokenizer_json: bytes, drops_space: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.drops_space = drops_space
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.four_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}
        self.groups: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if any(map(text.__contains__, SEPARATORS)):
            return [text]
        words = text.split()
        if self.drops_space:
            return words
        gaps = len(words) - 1
        single = gaps == text.count(" ") + text.count("\n") == len(text) - sum(map(len, words))
        if single and "\0" not in text:  # every gap is one space or line break
            return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return WITH_SPACE.findall(text)

    def _group(self, text: str) -> bytes:
        """Ids of letters or punctuation that stand together."""
        lower = text.lower() if self.drops_space else text
        written = lower.replace(" ", "Ġ") if lower.isascii() and lower != "\n" else lower.encode().decode("latin-1").translate(self.letters)
        ids = self.groups[text] = b"".join([self.four_bytes[t.id] for t in self.model.tokenize(written)])
        return ids

    def _learn(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            ids = b"".join([self.groups.get(g) or self._group(g) for g in plain.groups() if g])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self.known[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        encoded = []
        for text in texts:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {}
            if len(self.groups) > REMEMBERED_GROUPS:
                self.groups = {}
            words = self._pieces(text)
            ids = list(map(self.known.get, words))
            if None in ids:
                ids = [i if i is not None else self.known.get(w) or self._learn(w) for i, w in zip(ids, words)]
            encoded.append(b"".join(ids))
        return encoded
