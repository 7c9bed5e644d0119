"""Benchmark decontamination: search every training passage in an index of test items.

The index is a BM25 inverted index whose weights are scaled so that an item
scores 1 against its own text.  Items are numbered and cut into blocks, and each
posting list keeps its highest weight per block.  As in block-max WAND, a block
is opened only if the highest weights of a passage's words add up to
``LEAST_SCORE`` there; many passages are searched at once.  Every item at or
above that score is retrieved, and counts as leaked when the passage really
holds both its question and its answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.batches import map_batches, slices
from flowlens.llm.words import spread

K1, B = 1.2, 0.75
LEAST_SCORE = 0.6
SHINGLE_WORDS, OVERLAP = 5, 0.8
BLOCK = 8  # items
PASSAGES_AT_ONCE = 1000
#: Largest part of the benchmark that is sent to the executors as one index; more items take more passes.
INDEX_ITEMS, INDEX_CHARS = 20_000, 20_000_000
#: ASCII letters in lower case, other ASCII characters than letters and digits as spaces.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(256))
SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(PLAIN).split()


def shingles_of(words: list[bytes]) -> set[tuple]:
    """Five-word shingles; of a shorter text, all its words as one."""
    return {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The last sentence with a word is the answer, what stands before it the
    question; a single sentence is both."""
    body = text.rstrip(" \t\r\n.!?")
    cut = max(body.rfind(mark) for mark in (". ", "? ", "! ", "\n", ": "))
    question, answer = words_of(text[: cut + 1]), words_of(text[cut + 1 :])
    return (question or answer), (answer or question)


class ItemIndex:
    """Postings by word, block and item: each word has entries for its blocks
    (with the highest weight), and each entry has the weights of its items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = [words_of(text) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.parts = [tuple(shingles_of(p) for p in question_and_answer(text)) for _, text in items]
        self.longest = max(map(len, words))
        self.blocks = -(-len(items) // BLOCK)
        found = Counter(w for item in words for w in set(item))
        average = sum(map(len, words)) / len(words)
        self.terms = {w: i for i, w in enumerate(found)}
        postings = []
        for number, item in enumerate(words):
            norm = K1 * (1 - B + B * len(item) / average)
            weights = {
                w: math.log(1 + (len(items) - found[w] + 0.5) / (found[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in Counter(item).items()
            }
            total = sum(weights.values())
            postings += [(self.terms[w], number, weight / total) for w, weight in weights.items()]
        postings.sort()
        terms, self.items, self.weights = map(np.array, zip(*postings))
        entry = terms * self.blocks + self.items // BLOCK
        self.entry_start = np.flatnonzero(np.diff(entry, prepend=-1))
        self.entry_size = np.diff(self.entry_start, append=len(entry))
        self.entry_block = self.items[self.entry_start] // BLOCK
        self.entry_highest = np.maximum.reduceat(self.weights, self.entry_start)
        self.term_start = np.searchsorted(terms[self.entry_start], np.arange(len(found) + 1))

    def search(self, passages: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score of all hits, given distinct pairs of passage and word."""
        least = LEAST_SCORE - 1e-9
        sizes = self.term_start[terms + 1] - self.term_start[terms]
        entries = spread(self.term_start[terms], sizes)
        passages = np.repeat(passages, sizes)
        place = (passages - passages[0]) * self.blocks + self.entry_block[entries]
        opened = (np.bincount(place, self.entry_highest[entries]) >= least)[place]
        entries, passages = entries[opened], passages[opened]
        postings = spread(self.entry_start[entries], self.entry_size[entries])
        pairs = np.repeat(passages, self.entry_size[entries]) * len(self.ids) + self.items[postings]
        pairs, inverse = np.unique(pairs, return_inverse=True)
        scores = np.bincount(inverse, self.weights[postings], len(pairs))
        hits = scores >= least
        return pairs[hits] // len(self.ids), pairs[hits] % len(self.ids), scores[hits]


def _overlap(part: set[tuple], passage: list[bytes]) -> float:
    """Share of an item's shingles that a passage holds."""
    width = len(next(iter(part)))
    return len(part.intersection(zip(*(passage[i:] for i in range(width))))) / len(part)


def find_in_text(words: list[bytes], index: ItemIndex) -> dict[int, tuple[float, float, float]]:
    """Score and overlaps of every item that some passage of the text holds.

    Passages are twice as long as the longest item and overlap by half, so one
    of them holds any item whole.
    """
    step = max(index.longest, SHINGLE_WORDS)
    numbers = np.fromiter((index.terms.get(w, -1) for w in words), np.int64, len(words))
    at = np.flatnonzero(numbers >= 0)
    size = len(index.terms)
    # A word lies in the passage that starts in its own half and in the one before.
    pairs = np.unique(np.concatenate((at // step * size + numbers[at], np.maximum(at // step - 1, 0) * size + numbers[at])))
    best: dict[int, tuple] = {}
    last = pairs[-1] // size + 1 if len(pairs) else 0
    for first in range(0, last, PASSAGES_AT_ONCE):
        part = pairs[slice(*np.searchsorted(pairs, (first * size, (first + PASSAGES_AT_ONCE) * size)))]
        if not len(part):
            continue
        for passage, item, score in zip(*index.search(part // size, part % size)):
            text = words[passage * step : (passage + 2) * step]
            overlaps = [_overlap(p, text) for p in index.parts[item]]
            if min(overlaps) >= OVERLAP:
                best[index.ids[item]] = max(best.get(index.ids[item], ()), (float(score), *overlaps))
    return best


def _search_block(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def run(batches):
        index = ItemIndex(items)
        for part, texts in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                rows += [(doc_id, item, *found) for item, found in find_in_text(words_of(text), index).items()]
            types = [pa.int64()] * 2 + [pa.float64()] * 3
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in SCHEMA.split(", ")])

    return map_batches(docs.select("doc_id", "text"), run, SCHEMA)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items with any word, in blocks that fit one index."""
    block, chars = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if not words_of(text):
            continue
        if block and (len(block) == INDEX_ITEMS or chars + len(text) > INDEX_CHARS):
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item it holds: ``doc_id``,
    ``item_id``, ``score`` and the overlaps with question and answer.

    Every passage of every whole text is searched.  Null and empty texts and
    items match nothing; repeated rows repeat their result; a null ``doc_id``
    or ``item_id`` is carried along; other columns are ignored.  A benchmark
    beyond one index is searched in blocks, each with its own word statistics.
    """
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for items in item_blocks(benchmark):
        found = found.union(_search_block(docs, items))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged; rows without ``doc_id`` are kept."""
    leaking = find_leaks(docs, benchmark).where("doc_id is not null").select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)
