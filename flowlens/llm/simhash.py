"""SimHash near-duplicates through the binary Golay code.

A document's 64-bit fingerprint holds, per bit, the majority over its
four-word shingles' hashes.  Fingerprints are linked when at most four bits
differ.  To find them, a fingerprint is cut into segments of 22, 21 and 21
bits.  The 23-bit Golay code decodes any segment to its nearest codeword, and a
segment with one or two flipped bits shares a codeword within distance four
with the original.  With at most four differing bits over three segments,
either two segments differ in at most one bit each, or one is equal and the
others differ in two: both cases give common keys, and a join on the keys
finds every pair, which is then verified on all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import map_batches, shuffle_width, slices
from flowlens.llm.components import connected_components, link_within_buckets
from flowlens.sources.tables import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: (first bit, bits) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011


def fingerprint(text: str) -> int:
    """Majority fingerprint of a text; 0 without any word."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined, hash_of = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[SHINGLE_WORDS - 1 :].tolist() or [len(joined)]
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint with the same 64 bits) per row."""

    def run(batches):
        for part, texts in slices(batches):
            values = np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values)], names=["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, fingerprint bigint")


def _remainders() -> np.ndarray:
    """Remainder by the generator of each upper 12-bit part of a 23-bit word."""
    rest = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _near_patterns(remainders: np.ndarray) -> np.ndarray:
    """For each remainder, the flips of at most four bits that lead to a
    codeword, lightest first: one for light errors, six for three-bit errors."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            flips = sum(1 << b for b in bits)
            found[flips & 2047 ^ int(remainders[flips >> 11])].append(flips)
    return np.array([f + [-1] * (6 - len(f)) for f in found], np.int64)


class Golay:
    """Codeword numbers (12 bits) near segments of a fingerprint."""

    def __init__(self) -> None:
        self.remainders = _remainders()
        self.patterns = _near_patterns(self.remainders)

    def near(self, words: np.ndarray) -> np.ndarray:
        """All codewords within four flips, the nearest first, -1 where there are fewer than six."""
        flips = self.patterns[words & 2047 ^ self.remainders[words >> 11]]
        return np.where(flips < 0, -1, (words[:, None] ^ flips) >> 11)


def _keys(values: np.ndarray, golay: Golay, left: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys and the row each belongs to.

    Two segments with at most one flip each: the left side lists the first
    one's near codewords with the second one's nearest, the right side the
    other way round.  One equal segment: both sides list it with the next
    one's near codewords.
    """
    segments = [(values.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1) for at, bits in SEGMENTS]
    near = [golay.near(s) for s in segments]
    keys = []
    for i in range(3):
        j = (i + 1) % 3
        one, many = (j, i) if left else (i, j)
        shift_one, shift_many = (0, 12) if left else (12, 0)
        keys.append(np.where(near[many] < 0, -1, i << 36 | near[many] << shift_many | near[one][:, :1] << shift_one))
        keys.append(np.where(near[j] < 0, -1, (i + 3) << 36 | segments[i][:, None] << 12 | near[j]))
    table = np.concatenate(keys, axis=1)
    rows, _ = kept = np.nonzero(table >= 0)
    return table[kept], rows


def near_fingerprints(values: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fingerprint`` values
    differing in at most ``MAX_DISTANCE`` bits."""
    spread = values.repartition(shuffle_width(values.sparkSession), "fingerprint")

    def side(left: bool) -> DataFrame:
        def run(batches):
            golay = Golay()
            for batch in batches:
                nodes = batch.column("fingerprint").to_numpy()
                keys, rows = _keys(nodes, golay, left)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes[rows])], names=["bucket", "node"])

        return map_batches(spread, run, "bucket bigint, node bigint").withColumn("content", F.col("node"))

    return link_within_buckets(side(True), side(False), lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= MAX_DISTANCE)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` per input row.

    ``component_id`` is the smallest ``doc_id`` reachable over links, its own
    included.  Null and wordless texts share fingerprint 0 and are linked like
    any other; rows without a ``doc_id`` are linked too but never name a
    component (null if no member has an id).  Equal fingerprints are collapsed
    before the search, so groups of copies of any size cost one row.

    The tables joined here have a row per text, so the joins ask for a merge:
    what the driver holds does not grow with the documents.
    """
    prints = materialise(fingerprints(docs), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = materialise(distinct, "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct.select("fingerprint")))
    grouped = distinct.join(roots.hint("merge"), distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, all columns unchanged.

    The one with the smallest ``doc_id`` stays; of rows repeating that id, one
    stays.  Rows without an id cannot be told apart and all stay.
    """
    groups = materialise(near_duplicates(docs).where("doc_id is not null"), "near-duplicates")
    members = groups.groupBy("doc_id").agg(F.count("*").alias("copies"), F.min("component_id").alias("component_id"))
    removed = members.where("doc_id <> component_id").select("doc_id")
    repeated = materialise(members.where("doc_id = component_id and copies > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs.join(removed, "doc_id", "left_anti").select(docs.columns)
    single = docs.join(removed.union(repeated), "doc_id", "left_anti")
    return single.select(docs.columns).union(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    )
