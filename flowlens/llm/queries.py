"""One function per job over a folder of tables: ``(spark, tables_dir)`` to a DataFrame.

Each applies an operator of this package to a whole table and derives digest
columns (counts, checksums, joined spans) from its output.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (
    divergence,
    language,
    leaks,
    licenses,
    nearest,
    packing,
    passages,
    pii,
    quality,
    secrets,
    simhash,
    token_files,
)
from flowlens.llm.batches import documents, map_batches, shipped_file, tokenizer_file
from flowlens.sources.tables import fresh_folder, read_table

PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


def _of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _span_digest(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per pattern kind, a checksum of the pattern spans, and all spans as text."""
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(spans, (kind,))).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_joined(_of_kinds(spans, kinds)), 256).alias("base_sha256"),
        _joined(F.col(spans)).alias("spans"),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, and all spans."""
    return _span_digest(secrets.find_secrets(documents(spark, tables_dir)), "secrets", secrets.PATTERN_KINDS)


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per pattern, and all spans."""
    return _span_digest(pii.find_personal_data(documents(spark, tables_dir)), "personal_data", pii.PATTERN_KINDS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and token measures of every document, and whether it passes the quality rules."""
    model = shipped_file(tokenizer_file(quality.VOCABULARY))
    measured = quality.assess_quality(documents(spark, tables_dir), model)
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    more = ("n_tokens", "letters_per_token", "byte_share", "token_entropy")
    columns = [F.col(f"measures.{name}") for name in base]
    return measured.select("doc_id", *columns, "base_failed", "kept", *(F.col(f"measures.{name}") for name in more))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(documents(spark, tables_dir), shipped_file(tokenizer_file(PACKING_VOCABULARY)))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how well it matches."""
    return leaks.find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def _checksums(batches):
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    for batch in batches:
        ids = batch.column("token_ids")
        values = memoryview(ids.values.to_numpy()).cast("B")
        ends = ids.offsets.to_pylist()
        sums = pa.array([zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
        columns = [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), sums]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = fresh_folder(spark, "token-files")
    vocabulary = shipped_file(tokenizer_file(TOKEN_FILE_VOCABULARY))
    token_files.write_token_files(documents(spark, tables_dir), path, vocabulary)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(token_files.read_token_files(spark, path), _checksums, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share, and which occurrences to remove."""
    return passages.repeated_passages(documents(spark, tables_dir))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences recognised in each document."""
    return licenses.find_licenses(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = shipped_file(tokenizer_file(language.VOCABULARY))
    languages, probabilities = language.learn(language.training_part(docs.where(~held_out)), model)
    predicted = language.identify_language(docs, languages, probabilities, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.audit_sources(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
