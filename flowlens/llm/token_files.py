"""Token ids as Parquet files for training.

One row per document in ascending ``doc_id`` order: its ids as a list column,
their number and their position within the file.  Ids take few distinct values,
so they are dictionary-encoded and bit-packed (about two bytes each); the
ascending columns are delta-encoded.  Row groups and pages are small enough to
fetch a range of documents through the page index, and the metadata columns can
be read without touching the ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import map_batches, shuffle_width, slices
from flowlens.llm.encoder import TextEncoder

END = np.array([1], "<u4").tobytes()
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_json: bytes) -> None:
    """Tokenize every whole text, append id 1 and write the files to ``path``.

    A null or empty text has that id alone.  Rows without ``doc_id`` come
    first, rows repeating one are ordered by text; other columns are left out.
    """

    def run(batches):
        encoder, start = TextEncoder(tokenizer_json, drops_space=True), 0
        for part, texts in slices(batches):
            encoded = [ids + END for ids in encoder.encode(texts)]
            offsets = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in encoded])))
            values = np.frombuffer(b"".join(encoded), np.int32)
            columns = [
                part.column("doc_id"),
                pa.array(start + offsets[:-1]),
                pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file_start", "n_tokens", "token_ids"])
            start += int(offsets[-1])

    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(shuffle_width(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "doc_id bigint, file_start bigint, n_tokens bigint, token_ids array<int>"
    map_batches(ordered, run, schema).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``."""
    files = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))  # one row per file
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "token_ids"
    )
