"""Running batch functions over documents, in slices of bounded text size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flowlens.session import ship_package
from flowlens.sources.tables import read_table

SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, tables_dir, "documents")


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches so that each slice holds about ``SLICE_BYTES`` of text
    (one longer text makes a slice of its own) and give its texts, null as ''."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            start = stop


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped_file(path: str) -> bytes:
    """Content of a vocabulary file (at most a few MB), sent along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Spans:
    """Collects the spans found in a slice of documents into one Arrow list column."""

    def __init__(self) -> None:
        self.offsets, self.rows = [0], []

    def add(self, spans: list[tuple[str, int, int, float]]) -> None:
        self.rows += spans
        self.offsets.append(len(self.rows))

    def column(self) -> pa.Array:
        kinds, starts, ends, scores = zip(*self.rows) if self.rows else ((), (), (), ())
        struct = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(scores, pa.float64())],
            names=["kind", "start", "end", "score"],
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), struct)


SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
