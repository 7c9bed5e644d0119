"""Exact nearest vectors by integer inner product.

The vectors are dealt into groups, each held by one task in vertical layout:
one array per dimension.  Every group sees all queries.  Inner products grow
dimension block by dimension block; what the remaining dimensions can still add
is at most the product of the remaining lengths (Cauchy-Schwarz), so a candidate
whose ceiling lies below a query's k-th best score is dropped.  Once few
candidates are left, only those are carried on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import map_batches

#: Vectors of a group (held in memory by one task), and the fewest worth a group of their own.
GROUP_ROWS, SMALL_GROUP = 200_000, 4_096

#: Dimensions added between two looks at the bounds.
DIMENSIONS = 16

#: Candidates and queries compared at a time.
CANDIDATES, QUERIES = 4_096, 256

#: Share of pairs below which only the surviving pairs are carried on.
FEW = 0.1


def _quantised(rows: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and ``floor(scale * x)`` of the finite vectors, cut or filled up with zeros to ``width``."""
    lists = rows.column("vector")
    ids = rows.column("vec_id").to_numpy()
    values = lists.flatten().to_numpy().astype(np.float64)
    lengths = pc.list_value_length(lists).to_numpy()
    owner = np.repeat(np.arange(len(ids)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    finite = np.ones(len(ids), bool)
    finite[owner[~np.isfinite(values)]] = False
    inside = (place < width) & finite[owner]
    matrix = np.zeros((len(ids), width))
    matrix[owner[inside], place[inside]] = np.floor(scale * values[inside])
    return ids[finite], matrix[finite]


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of what follows each dimension block, one row per block."""
    after = np.cumsum(vectors[::-1] ** 2, axis=0)[::-1]
    ends = range(DIMENSIONS, len(vectors) + DIMENSIONS, DIMENSIONS)
    return np.sqrt([after[e] if e < len(vectors) else np.zeros(vectors.shape[1]) for e in ends])


class VerticalGroup:
    """Vectors of one group, one array per dimension, the weightiest dimensions first."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self.ids = ids
        self.order = np.argsort(-(matrix**2).sum(axis=0), kind="stable")
        self.columns = np.ascontiguousarray(matrix.T[self.order])
        self.rest = _remaining(self.columns)
        self.longest = float(np.sqrt((matrix**2).sum(axis=1).max(initial=0)))

    def search(self, ids: np.ndarray, matrix: np.ndarray, k: int) -> list[np.ndarray]:
        """Query id, vector id and score of the ``k`` best vectors of each query, equal scores by vector id."""
        queries = np.ascontiguousarray(matrix.T[self.order])
        bound = self.longest * float(np.sqrt((queries**2).sum(axis=0).max(initial=0)))
        # Sums of whole numbers are exact in the narrowest type that holds the bound.
        kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
        if self.columns.dtype != kind:
            self.columns = self.columns.astype(kind)
        rest, queries = _remaining(queries), queries.astype(kind)
        slack = 4 + bound * 1e-12

        best = [np.empty(0, np.int64)] * 3
        least = np.full(len(ids), -np.inf)
        for at in range(0, len(self.ids), CANDIDATES):
            part = slice(at, at + CANDIDATES)
            query, candidate, score = _survivors(
                ids, queries, rest, self.ids[part], self.columns[:, part], self.rest[:, part], least, slack, k
            )
            found = (query, self.ids[part][candidate], score.astype(np.int64))
            query, candidate, score = map(np.concatenate, zip(best, found))
            order = np.lexsort((candidate, -score, query))
            query, candidate, score = query[order], candidate[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = [column[place < k] for column in (query, candidate, score)]
            least[query[place == k - 1]] = score[place == k - 1]
        return [ids[best[0]], *best[1:]]


def _survivors(ids, queries, rest, candidates, columns, candidate_rest, least, slack, k):
    """The (query, candidate) positions whose score may reach the query's ``least``, with that score."""
    sums = np.zeros((len(ids), len(candidates)), queries.dtype)
    pairs = None
    for block, start in enumerate(range(0, len(columns), DIMENSIONS)):
        if pairs is None:
            sums += queries[start : start + DIMENSIONS].T @ columns[start : start + DIMENSIONS]
            if block == 0 and len(candidates) > k:
                least = np.maximum(least, _reached(ids, queries, candidates, columns, sums, k))
            alive = sums + np.outer(rest[block], candidate_rest[block]).astype(np.float32) >= least[:, None] - slack
            if np.count_nonzero(alive) <= FEW * alive.size:
                pairs = np.nonzero(alive)
                sums = sums[pairs]
        else:
            query, candidate = pairs
            for dimension in range(start, min(start + DIMENSIONS, len(columns))):
                sums += queries[dimension][query] * columns[dimension][candidate]
            alive = sums + rest[block][query] * candidate_rest[block][candidate] >= least[query] - slack
            pairs, sums = (query[alive], candidate[alive]), sums[alive]
    if pairs is None:
        pairs = np.nonzero(sums >= least[:, None] - slack)
        sums = sums[pairs]
    other = ids[pairs[0]] != candidates[pairs[1]]
    return pairs[0][other], pairs[1][other], sums[other]


def _reached(ids, queries, candidates, columns, sums, k) -> np.ndarray:
    """A score that ``k`` candidates of each query reach: the full scores of those that lead so far."""
    leading = np.argpartition(-sums, k, axis=1)[:, : k + 1]
    scores = np.einsum("dq,dqc->qc", queries, columns[:, leading]).astype(np.float64)
    scores[candidates[leading] == ids[:, None]] = -np.inf
    return np.sort(scores, axis=1)[:, 1]


def _search_group(width: int, k: int, scale: int):
    """Search one group: its vectors come first, then all queries, both in order of their ids."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        group, last = None, {False: None, True: None}
        for batch in batches:
            for asked in (False, True):
                ids, matrix = _quantised(batch.filter(pc.equal(batch.column("asked"), asked)), width, scale)
                if not len(ids):
                    continue
                fresh = np.append(ids[0] != last[asked], ids[1:] != ids[:-1])
                last[asked] = ids[-1]
                ids, matrix = ids[fresh], matrix[fresh]
                if not asked:
                    held.append((ids, matrix))
                    continue
                if group is None and held:
                    group = VerticalGroup(np.concatenate([i for i, _ in held]), np.concatenate([m for _, m in held]))
                    held = []
                for at in range(0, len(ids) if group else 0, QUERIES):
                    found = group.search(ids[at : at + QUERIES], matrix[at : at + QUERIES], k)
                    yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; equal scores by ``vec_id``.

    Both tables have ``vec_id`` and ``embedding`` (numbers); each component x
    counts as ``floor(scale * x)``, and scores are exact while they fit 64 bits.
    A vector is never its own neighbour: candidates with the query's ``vec_id``
    are left out.  Vectors that are null or hold a null or non-finite component
    take no part; missing dimensions count as zero; of rows that share a
    ``vec_id`` the lowest vector counts.  A query without candidates has no rows.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null)"
    held, asked = (df.where(usable).select("vec_id", F.col("embedding").alias("vector")) for df in (vectors, queries))
    n, width = held.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    groups = max(-(-n // GROUP_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // SMALL_GROUP)), 1)
    held = held.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("part"), F.lit(False).alias("asked"), "vec_id", "vector")
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), F.lit(True).alias("asked"), "vec_id", "vector")
    dealt = held.union(asked).repartitionById(groups, F.col("part")).sortWithinPartitions("asked", "vec_id", "vector")
    found = map_batches(dealt.drop("part"), _search_group(width, k, scale), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
