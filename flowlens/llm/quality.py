"""Quality rules: word and line counts, and how well a public tokenizer fits.

A vocabulary learned from ordinary text cuts ordinary text into few, varied
tokens.  Per document this module measures characters (letters and digits) per
token, the share of tokens that fall back to single bytes, and the entropy of
the token distribution relative to its highest possible value.  How well one
vocabulary fits differs by language, so a document is rejected when it lies
outside a band around the median of its language, or of its script where the
language is unknown.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flowlens.llm.batches import map_batches, slices
from flowlens.llm.words import WordTable, bounds
from flowlens.sources.tables import materialise

VOCABULARY = "piece_bpe_32k.model"
LATIN = re.compile("[A-Za-z\u00c0-\u024f]")
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Accepted distance from the median document of the same language."""

    least_letters: float = 0.85  # letters and digits per token, times the median
    most_letters: float = 1.5
    more_bytes: float = 0.10  # byte-fallback share above the median
    least_entropy: float = 0.5  # relative token entropy, times the median


LEAST_WORDS, MOST_REPEATED = 50, 50  # words; per cent of words in repeated three-word windows

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, letters_per_token double, byte_share double, token_entropy double, script string"
)


def repeated_words(words: np.ndarray) -> int:
    """Words covered by three-word windows found at least twice; ``words`` are numbers below 2**31."""
    if len(words) < 4:
        return 0
    pairs, width = words[:-2] << 21 | words[1:-1], 21
    if words.max() >> width:  # three such numbers need more than 64 bits: number the pairs first
        pairs, width = np.unique(words[:-2] << 31 | words[1:-1], return_inverse=True)[1], 31
    windows = pairs << width | words[2:]
    order = np.argsort(windows, kind="stable")
    equal = np.diff(windows[order]) == 0
    again = np.zeros(len(words), bool)
    first, second = order[:-1][equal], order[1:][equal]
    for shift in range(3):
        again[first + shift] = again[second + shift] = True
    return int(again.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


class Pieces:
    """A public vocabulary: which pieces are single bytes, and how many letters and digits each holds."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(texts))])
        self.latin = np.array([len(LATIN.findall(t)) for t in texts]) * ~self.is_byte
        self.letters = np.array([sum(map(str.isalnum, t)) for t in texts]) * ~self.is_byte

    def encode(self, words: list[bytes]) -> list[list[int]]:
        return self.model.encode([w.decode() for w in words], num_threads=1)

    def measures(self, tokens: np.ndarray) -> list:
        """Tokens, letters and digits per token, byte share, relative entropy and script of a document's tokens."""
        total, fallback, letters = len(tokens), int(self.is_byte[tokens].sum()), int(self.letters[tokens].sum())
        used = np.bincount(tokens)
        shares = used[used > 0] / total
        entropy = float(-(shares * np.log2(shares)).sum() / np.log2(total)) if total > 1 else 0.0
        script = "latin" if 2 * int(self.latin[tokens].sum()) >= letters + fallback else "other"
        return [total, letters / total, fallback / total, entropy, script]


def measure_documents(docs: DataFrame, keep: list[str], model: bytes, name: str = "measures") -> DataFrame:
    """The columns ``keep`` of each document and a struct ``name`` with the
    measures of its whole text.  A null or wordless text has counts of 0 and
    no token measures."""
    fields = [f.split()[0] for f in MEASURES.split(", ")]

    def run(batches):
        pieces = Pieces(model)
        table = WordTable(pieces.encode)
        for part, texts in slices(batches):
            split = [t.encode().split() for t in texts]
            cuts = bounds(map(len, split))
            numbers = table.numbers([w for words in split for w in words])
            rows = []
            for text, start, end in zip(texts, cuts, cuts[1:]):
                words = numbers[start:end]
                chars = len(text) - sum(map(text.count, SPACES))
                counts = [len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words)]
                rows.append(counts + (pieces.measures(table.tokens(words)) if len(words) else [0, None, None, None, None]))
            types = [{"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}[f.split()[1]] for f in MEASURES.split(", ")]
            found = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=fields)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), found], names=[*keep, name])

    schema = StructType([*docs.select(*keep).schema, StructField(name, StructType.fromDDL(MEASURES))])
    return map_batches(docs.select(*dict.fromkeys([*keep, "text"])), run, schema)


def judge(measured: DataFrame, name: str = "measures", band: Band = Band()) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a written table of measured documents."""
    m = {f: F.col(f"{name}.{f}") for f in ("n_words", "n_repeat_words", "letters_per_token", "byte_share", "token_entropy", "script")}
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
    group = F.coalesce("lang", m["script"], F.lit(""))
    medians = (
        measured.where(~failed)
        .groupBy(group.alias("band_group"))
        .agg(*(F.percentile_approx(m[f], 0.5, 1000).alias(f"median_{f}") for f in ("letters_per_token", "byte_share", "token_entropy")))
    )
    fits = (
        m["letters_per_token"].between(
            band.least_letters * F.col("median_letters_per_token"), band.most_letters * F.col("median_letters_per_token")
        )
        & (m["byte_share"] <= F.col("median_byte_share") + band.more_bytes)
        & (m["token_entropy"] >= band.least_entropy * F.col("median_token_entropy"))
    )
    judged = measured.join(F.broadcast(medians), group == F.col("band_group"), "left")  # one row per language or script
    return judged.select(*measured.columns, failed.alias("base_failed"), (~failed & F.coalesce(fits, F.lit(False))).alias("kept"))


def assess_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``lang``, ``measures``, ``base_failed`` and ``kept`` per input row."""
    return judge(materialise(measure_documents(docs, ["doc_id", "lang"], model), "quality"))


def keep_good_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents that pass all rules, columns unchanged."""
    name = "measures"
    while name in docs.columns:
        name += "_"
    measured = materialise(measure_documents(docs, docs.columns, model, name), "quality")
    verdict = judge(measured.select("lang", F.struct("*").alias("document"), name), name)
    return verdict.where("kept").select(*(F.col("document")[c].alias(c) for c in docs.columns))
