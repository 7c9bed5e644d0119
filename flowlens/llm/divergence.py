"""How the sources of one language differ in their words.

Texts repeat the same white-space chunks ("the", "the,", "(the") over and over.
Each document is therefore only cut into chunks and counted; chunks then meet
over the whole corpus, each distinct one is cut into terms once, and its counts
are handed to those terms.  Counts travel as lists per source, together with
the first few documents of each chunk: enough to tell exactly whether a term
occurs in ``min_documents`` documents, and bounded however frequent a chunk is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import map_batches, slices
from flowlens.sources.tables import materialise

#: Terms are runs of ASCII letters and non-ASCII characters; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

#: Chunk counts and distinct chunks a task gathers before it passes them on; they bound its memory.
GATHERED_COUNTS, GATHERED_CHUNKS = 2_000_000, 500_000

#: Cells of the term-by-source table worked on at a time.
TABLE_CELLS = 2_000_000

COUNTS = "sources array<int>, counts array<bigint>, documents array<bigint>"


def _lists(rows: np.ndarray, n_rows: int, values: np.ndarray) -> pa.Array:
    """One list per row from values in row order."""
    offsets = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n_rows))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _count_lists(n_rows: int, row, source, count, document_row, document, enough: int) -> list[pa.Array]:
    """Per row: its sources, the summed count of each, and up to ``enough`` distinct documents."""
    width = int(source.max(initial=0)) + 1
    cell = row * width + source
    order = np.argsort(cell)
    cell = cell[order]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    sums = np.add.reduceat(count[order], starts) if len(starts) else count
    cell = cell[starts]

    order = np.lexsort((document, document_row))
    owner, document = document_row[order], document[order]
    fresh = (np.diff(owner, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0)
    owner, document = owner[fresh], document[fresh]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < enough
    return [
        _lists(cell // width, n_rows, (cell % width).astype(np.int32)),
        _lists(cell // width, n_rows, sums),
        _lists(owner[kept], n_rows, document[kept]),
    ]


class _ChunkCounts:
    """Chunk counts of many documents, with chunks, languages and documents as numbers."""

    def __init__(self, enough: int) -> None:
        self.enough = enough
        self.chunks: dict[bytes, int] = {}
        self.languages: dict[str, int] = {}
        self.found: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, texts: list[str], languages: list[str], sources: np.ndarray, documents: np.ndarray) -> None:
        cut = [text.encode().split() for text in texts]
        flat = list(chain.from_iterable(cut))
        for chunk in set(flat).difference(self.chunks):
            self.chunks[chunk] = len(self.chunks)
        for language in set(languages).difference(self.languages):
            self.languages[language] = len(self.languages)
        chunk = np.fromiter(map(self.chunks.__getitem__, flat), np.int64, len(flat))
        text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, cut), np.int64, len(cut)))
        pair, count = np.unique(chunk * len(texts) + text, return_counts=True)
        chunk, text = np.divmod(pair, len(texts))
        language = np.fromiter(map(self.languages.__getitem__, languages), np.int64, len(languages))
        self.found.append((language[text], chunk, sources[text], count, documents[text]))
        self.size += len(pair)

    def full(self) -> bool:
        return self.size > GATHERED_COUNTS or len(self.chunks) > GATHERED_CHUNKS

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row per language and chunk; counting then starts afresh."""
        if self.size:
            language, chunk, source, count, document = map(np.concatenate, zip(*self.found))
            keys, row = np.unique(language * len(self.chunks) + chunk, return_inverse=True)
            language, chunk = np.divmod(keys, len(self.chunks))
            columns = [
                pa.array(list(self.languages)).take(pa.array(language)),
                pa.array(list(self.chunks), pa.binary()).take(pa.array(chunk)),
                *_count_lists(len(keys), row, source, count, row, document, self.enough),
            ]
            whole = pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "sources", "counts", "documents"])
            yield from (whole.slice(at, 50_000) for at in range(0, len(keys), 50_000))
        self.__init__(self.enough)


def _count_chunks(enough: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _ChunkCounts(enough)
        seen = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part, texts in slices([batch]):
                documents = np.arange(seen, seen + len(texts))
                seen += len(texts)
                counts.add(texts, part.column("lang").to_pylist(), part.column("source_no").to_numpy(), documents)
                if counts.full():
                    yield from counts.rows()
        yield from counts.rows()

    return count


def _merged(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Merge the rows of equal language and key (the first two columns), which
    follow one another; of a key that goes on in the next batch only the merged
    row is carried over."""
    carried = None
    for batch in batches:
        if carried is not None:
            batch = pa.concat_batches([carried, batch])
        if not batch.num_rows:
            continue
        language, key, sources, counts, documents = batch.columns
        differs = [pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in (language, key)]
        row = np.concatenate(([0], np.cumsum(differs[0] | differs[1])))
        firsts = np.flatnonzero(np.diff(row, prepend=-1))
        lists = _count_lists(
            len(firsts),
            np.repeat(row, pc.list_value_length(sources).to_numpy()),
            sources.flatten().to_numpy().astype(np.int64),
            counts.flatten().to_numpy(),
            np.repeat(row, pc.list_value_length(documents).to_numpy()),
            documents.flatten().to_numpy(),
            enough,
        )
        merged = pa.RecordBatch.from_arrays([language.take(firsts), key.take(firsts), *lists], names=batch.schema.names)
        carried = merged.slice(merged.num_rows - 1)
        yield merged.slice(0, merged.num_rows - 1)
    if carried is not None:
        yield carried


def _cut_chunks(enough: int):
    """Cut each distinct chunk into terms and give every term the chunk's counts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches, enough):
            terms = [chunk.translate(TERM_BYTES).split() for chunk in batch.column("chunk").to_pylist()]
            owner = np.repeat(np.arange(len(terms)), np.fromiter(map(len, terms), np.int64, len(terms)))
            language, _, *counts = batch.take(pa.array(owner)).columns
            flat = pa.array(list(chain.from_iterable(terms)), pa.binary())
            yield pa.RecordBatch.from_arrays([language, flat, *counts], names=["lang", "term", "sources", "counts", "documents"])

    return cut


def _keep_terms(enough: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches, enough):
            kept = batch.filter(pc.greater_equal(pc.list_value_length(batch.column("documents")), enough))
            columns = [kept.column("lang"), kept.column("term").cast(pa.string()), kept.column("sources"), kept.column("counts")]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "sources", "counts"])

    return keep


def language_sources(docs: DataFrame) -> DataFrame:
    """Every occurring ``lang`` and ``source`` with the source's number in its language."""
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return docs.select("lang", "source").na.fill("").distinct().withColumn("source_no", number)


def count_terms(docs: DataFrame, sources: DataFrame, min_documents: int = 3) -> DataFrame:
    """The terms found in at least ``min_documents`` documents of their language:
    ``lang``, ``term``, and as lists ``sources`` (numbers from
    :func:`language_sources`) with the occurrences in each (``counts``)."""
    texts = docs.select("text", "lang", "source").na.fill("").join(sources, ["lang", "source"])
    chunks = map_batches(texts.select("text", "lang", "source_no"), _count_chunks(min_documents), f"lang string, chunk binary, {COUNTS}")
    chunks = chunks.repartition("lang", "chunk").sortWithinPartitions("lang", "chunk")
    terms = map_batches(chunks, _cut_chunks(min_documents), f"lang string, term binary, {COUNTS}")
    terms = terms.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return map_batches(terms, _keep_terms(min_documents), "lang string, term string, sources array<int>, counts array<bigint>")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 (count + 1) / total)``, three digits at a time so that no product leaves 64 bits."""
    rest, quotient = counts + 1, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Language, rows, and flat arrays of each occurrence's row, source and count, with the totals per source."""
    for batch in batches:
        for language in pc.unique(batch.column("lang")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), language))
            totals = rows.column("totals")[0].values.to_numpy()
            step = max(1, TABLE_CELLS // len(totals))
            for at in range(0, rows.num_rows, step):
                part = rows.slice(at, step)
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("sources")).to_numpy())
                yield language, part, row, part.column("sources").flatten().to_numpy(), part.column("counts").flatten().to_numpy(), totals


def _pair_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed gaps between each two sources over the terms of a batch."""
    for language, part, row, source, count, totals in _by_language(batches):
        shares = np.tile(_shares(np.zeros_like(totals), totals), (part.num_rows, 1))
        shares[row, source] = _shares(count, totals[source])
        numbers = np.arange(len(totals), dtype=np.int32)
        for own in numbers:
            sums = _gap(shares[:, own : own + 1], shares).sum(axis=0)
            columns = [pa.array([language] * len(totals)), pa.array(np.full_like(numbers, own)), pa.array(numbers), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source_no", "other_no", "value"])


def _term_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gap between a source and its language for each term the source uses more."""
    for language, part, row, source, count, totals in _by_language(batches):
        everywhere = np.zeros(part.num_rows, np.int64)
        np.add.at(everywhere, row, count)
        p = _shares(count, totals[source])
        q = _shares(everywhere, part.column("total")[0].as_py())[row]
        more = p > q
        columns = [
            pa.array([language] * int(more.sum()), pa.string()),
            pa.array(source[more]),
            part.column("term").take(pa.array(row[more])),
            pa.array(_gap(p, q)[more]),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "source_no", "item", "value"])


def audit_sources(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set a source apart.

    A term's share in a group is ``1 + floor(10^9 (count + 1) / (N + V))`` for
    the ``V`` kept terms of the language and their ``N`` occurrences in the
    group; the gap between shares ``p`` and ``q`` is ``floor((p - q)^2 / q)``.
    Rows with ``part`` "pair" give for each source and other source (``item``)
    the gap summed over all kept terms; rows with "term" the ``top_terms``
    terms that the source uses more than its language does, by gap.  ``rank``
    counts from 1, by ``value`` descending and then ``item``.

    Null texts, languages and sources count as empty; a source without terms
    still has its pairs.  Every row is a document, repeated ones included.
    Without documents the result is empty.
    """
    sources = materialise(language_sources(docs), "language-sources")
    terms = materialise(count_terms(docs, sources, min_documents), "source-terms")

    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    occurrences = (
        terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("o"))
        .groupBy("lang", F.col("o.sources").alias("source_no"))
        .agg(F.sum("o.counts").alias("n"))
    )
    totals = (
        sources.join(kept, "lang")
        .join(occurrences, ["lang", "source_no"], "left")
        .na.fill(0, ["n"])
        .groupBy("lang")
        .agg(
            F.transform(F.array_sort(F.collect_list(F.struct("source_no", (F.col("n") + F.col("kept")).alias("t")))), lambda x: x.t).alias("totals"),
            (F.sum("n") + F.first("kept")).alias("total"),
        )
    )
    terms = terms.join(totals, "lang")

    others = sources.select("lang", F.col("source").alias("item"), F.col("source_no").alias("other_no"))
    sums = map_batches(terms, _pair_gaps, "lang string, source_no int, other_no int, value bigint")
    sums = sums.groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value"))
    pairs = (
        sources.join(others, "lang")
        .where("source_no <> other_no")
        .join(sums, ["lang", "source_no", "other_no"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    gaps = map_batches(terms, _term_gaps, "lang string, source_no int, item string, value bigint")
    words = gaps.join(sources, ["lang", "source_no"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).union(
        words.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    )
