"""Packing, token files and quality measures: exact round trips and brute force."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from flowlens.llm import packing, quality, token_files
from flowlens.llm.encoder import TextEncoder
from tokenizers import Tokenizer

from .conftest import prose, vocabulary


def encoded(name, texts, end):
    tokenizer = Tokenizer.from_buffer(vocabulary(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_packing_keeps_every_token_once(make_docs, odd_texts):
    texts = odd_texts + [prose(i, 13 * i % 700) for i in range(150)]
    rows = packing.pack_documents(make_docs(texts), vocabulary("byte_bpe_50k.json")).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in enumerate(encoded("byte_bpe_50k.json", texts, 0)):
        assert [i for _, part, _ in sorted(documents[doc_id]) for i in part] == ids
        assert {total for *_, total in documents[doc_id]} == {len(ids)}
    fills = []
    for pieces in sequences.values():
        fill = 0
        for offset, length in sorted(pieces):
            assert offset == fill
            fill += length
        fills.append(fill)
    assert max(fills) <= 1024 and sum(f < 1024 for f in fills) <= 8  # at most one a partition


@pytest.mark.parametrize("name, drops_space", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_any_white_space_gives_the_tokenizers_ids(name, drops_space):
    draw = random.Random(4)
    texts = ["a\tb\tc\n\n\nd", " a b", "a b "]
    texts += ["".join(draw.choices(["a", "Bc", "é.", " ", "\n", "\t", "\r\n", "\u00a0"], k=draw.randrange(1, 14))) for _ in range(2_000)]
    found = TextEncoder(vocabulary(name), drops_space).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [ids[:-1] for ids in encoded(name, texts, 0)]


def test_level_choice_is_the_smallest_sum_of_squares():
    levels = packing.LevelArray(10)
    draw = np.random.default_rng(4)
    for size in draw.integers(1, 10, 300).tolist():
        counts = levels.counts.copy()
        sums = {}
        for level in [0, *np.flatnonzero(counts)]:
            if level + size <= 10:
                after = counts.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 10
                sums[level] = int((after[1:10] ** 2).sum())
        assert sums[levels.best_level(size)] == min(sums.values())
        levels.add(("piece", 0, size), size)


def test_token_files_round_trip(spark, make_docs, odd_texts, tmp_path):
    texts = odd_texts + [prose(i, 50) for i in range(40)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(make_docs(texts).orderBy("n_chars"), path, vocabulary("word_bpe_49k.json"))
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    expected = encoded("word_bpe_49k.json", texts, 1)
    assert [r.doc_id for r in rows] == list(range(len(texts))) and [r.token_ids for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    empty = str(tmp_path / "empty")
    token_files.write_token_files(make_docs(texts).limit(0), empty, vocabulary("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, empty).count() == 0


def plain_measures(text):
    words = (text or "").encode().split()
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines, seen = 0, set()
    for line in (text or "").split("\n"):
        if line.encode().split():
            lines += line in seen
            seen.add(line)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (len(words), sum(len(w.decode()) for w in words), symbols, lines, len(again))


def test_quality_measures_and_verdicts(make_docs, odd_texts):
    noisy = " ".join(w + "###" for w in prose(5, 200).split())
    texts = odd_texts[:8] + ["a b c a b c\na\na\n\n\na b", noisy] + [prose(i, 120 + i) for i in range(30)]
    rows = {r.doc_id: r for r in quality.assess_quality(make_docs(texts), vocabulary(quality.VOCABULARY)).collect()}
    for i, text in enumerate(texts):
        m = rows[i].measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_measures(text), i
        assert rows[i].base_failed == (m.n_words < 50 or 100 * m.n_repeat_words > 50 * m.n_words)
    assert not rows[9].kept and not rows[9].base_failed
    assert all(rows[i].kept for i in range(10, len(texts)))
    kept = quality.keep_good_documents(make_docs(texts), vocabulary(quality.VOCABULARY))
    assert kept.columns == make_docs([]).columns and {r.doc_id for r in kept.collect()} == set(range(10, len(texts)))


def test_checksum_is_of_little_endian_ids(make_docs):
    row = packing.pack_documents(make_docs(["hello"]), vocabulary("byte_bpe_50k.json")).first()
    assert zlib.crc32(row.tokens) == zlib.crc32(np.array(encoded("byte_bpe_50k.json", ["hello"], 0)[0], "<u4").tobytes())
