"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
with the forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import map_batches, slices
from flowlens.llm.words import bounds

VOCABULARY = "piece_bpe_32k.model"


def _letters() -> re.Pattern:
    """Runs of letters; signs such as ½, ² and ① count as word characters, but are no letters.

    Lists what is a letter: exceptions from the word characters would be tried
    one by one at every character of a text.  ASCII stands apart, so that the
    long list is not searched at every space.
    """
    is_letter = np.array([False, *map(str.isalpha, map(chr, range(0x80, 0x110000))), False])
    edges = 0x80 + np.flatnonzero(is_letter[1:] != is_letter[:-1]).reshape(-1, 2)
    others = "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in edges.tolist())
    return re.compile(rf"(?:[A-Za-z]++|(?![\x00-\x7F])[{others}]++)++")


LETTERS = _letters()
#: Documents a model is learned from at most, about; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
SMOOTHING = 0.1
UNKNOWN = 1e-9  # probability of one character outside the vocabulary
WORD_CHARS = 32  # longer words are scored in parts of this length
REMEMBERED = 1_000_000


def _load(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def training_part(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``most`` of the documents with a language, by a hash of ``doc_id``."""
    known = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    share = min(1.0, most / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < round(share * (1 << 20)))


def learn(docs: DataFrame, model: bytes) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, one row per piece.

    Counts the vocabulary's own segmentation of lower-cased words.  What comes
    to the driver is bounded by the vocabulary times the number of languages.
    """

    def run(batches):
        vocabulary = _load(model)
        for part, texts in slices(batches):
            counts: dict[str, np.ndarray] = {}
            for lang, text in zip(part.column("lang").to_pylist(), texts):
                words = LETTERS.findall(text.lower())
                ids = vocabulary.encode(" ".join(words), num_threads=1) if words else []
                counts[lang] = counts.get(lang, 0) + np.bincount(ids, minlength=vocabulary.vocab_size())
            for lang, found in counts.items():
                pieces = np.flatnonzero(found)
                columns = [pa.array([lang] * len(pieces), pa.string()), pa.array(pieces), pa.array(found[pieces])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "piece", "n"])

    counted = map_batches(docs, run, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((_load(model).vocab_size(), len(languages)), SMOOTHING)
    counts[table["piece"], np.searchsorted(languages, table["lang"])] += table["n"]
    return languages, counts / counts.sum(axis=0)


class ForwardScorer:
    """Log-probability of words under every language."""

    def __init__(self, model: bytes, probabilities: np.ndarray) -> None:
        vocabulary = _load(model)
        self.pieces = {vocabulary.id_to_piece(i): i for i in range(vocabulary.vocab_size())}
        # Beginnings of pieces, -1 where one is no piece itself: a search stops where no piece goes on.
        self.beginnings = {p[:n]: -1 for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.probabilities = np.vstack((probabilities, np.full(probabilities.shape[1], UNKNOWN)))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, self.probabilities.shape[1]))

    def score(self, words: list[str]) -> np.ndarray:
        """Forward algorithm over a batch of words: ``reach[w, t]`` is the
        probability of the first ``t`` characters of word ``w``."""
        # A step of the algorithm as one number: word, start and piece, in 36, 8 and 20 bits.
        found: list[list[int]] = [[] for _ in range(WORD_CHARS + 2)]
        get, unknown = self.beginnings.get, len(self.probabilities) - 1
        for row, word in enumerate(words):
            text = "▁" + word
            for start, letter in enumerate(text):
                step, end = row << 28 | start << 20, start + 1
                piece = get(letter)
                found[end].append(step | (unknown if piece is None or piece < 0 else piece))
                while piece is not None and end < len(text):
                    end += 1
                    piece = get(text[start:end])
                    if piece is not None and piece >= 0:
                        found[end].append(step | piece)
        reach = np.zeros((WORD_CHARS + 2, len(words), self.probabilities.shape[1]))
        reach[0] = 1.0
        for end in range(1, WORD_CHARS + 2):
            if found[end]:
                steps = np.array(found[end], np.int64)
                rows = steps >> 28
                shares = reach[steps >> 20 & 255, rows] * self.probabilities[steps & (1 << 20) - 1]
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                reach[end, rows[first]] = np.add.reduceat(shares, first)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        return np.log(reach[lengths, np.arange(len(words))])

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed word scores of each text, and its number of words."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [LETTERS.findall(t.lower()) for t in texts]
        words = [w for s in split for w in s]
        if any(len(w) > WORD_CHARS for w in words):
            split = [[w[i : i + WORD_CHARS] for w in s for i in range(0, len(w), WORD_CHARS)] for s in split]
            words = [w for s in split for w in s]
        new = list(set(words).difference(self.known))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.scores = np.concatenate((self.scores, self.score(part)))
        cuts = bounds(map(len, split))
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sums = [self.scores[numbers[a:b]].sum(axis=0) for a, b in zip(cuts, cuts[1:])]
        return np.array(sums).reshape(len(texts), -1), np.diff(cuts)


def identify_language(docs: DataFrame, languages: list[str], probabilities: np.ndarray, model: bytes) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the share of the best language
    in the summed likelihood, 0 to 1) per input row.

    A text that is null or has no letter gives ``und`` and 0, as does every
    text when nothing was learned; other columns are ignored.
    """

    def run(batches):
        scorer = ForwardScorer(model, probabilities)
        for part, texts in slices(batches):
            if languages:
                sums, words = scorer.texts(texts)
                best = sums.argmax(axis=1)
                score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                best = score = words = np.zeros(len(texts), np.int64)
            named = [languages[b] if n else "und" for b, n in zip(best, words)]
            columns = [part.column("doc_id"), pa.array(named, pa.string()), pa.array(np.where(words > 0, score, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, lang_pred string, score double")
