"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.sources.tables import materialise


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the lowest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (bigint columns ``a``, ``b``) to the lowest
    node it is linked with: columns ``node``, ``root``.

    Each round hangs a node's higher neighbours, then its lower ones, onto the
    lowest node around it, until every component is a star.  The number of
    rounds grows with the logarithm of the longest chain.  Minima are
    pre-aggregated and each round is a written table, so neither a node with
    very many links nor a lost executor holds the job up.  Nulls and loops are
    ignored; an empty table gives an empty result.
    """
    links = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        higher = (
            both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        higher = materialise(higher, "edges")
        low = _lowest(higher)
        links = materialise(
            higher.join(low, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct(),
            "edges",
        )
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def link_within_buckets(left: DataFrame, right: DataFrame, similar) -> DataFrame:
    """Edges that join every pair of similar nodes sharing a bucket, without
    writing all pairs of a crowded bucket.

    ``left`` and ``right`` have ``bucket``, ``node`` and ``content``;
    ``similar(x, y)`` tests two content columns.  The bucket's leader (its
    lowest node) is linked to each node similar to it.  Two such nodes are
    connected through the leader already, so only pairs with a node that the
    leader does not reach are compared and written one by one.

    A node may stand in many buckets, which size estimates made from the nodes
    do not see, so the joins ask for a merge: no side is sent through the driver.
    """
    leaders = right.groupBy("bucket").agg(F.min_by("content", "node").alias("leader_content"), F.min("node").alias("leader"))

    def beside(side: DataFrame) -> DataFrame:
        return side.join(leaders.hint("merge"), "bucket").withColumn("near", similar(F.col("content"), F.col("leader_content")))

    x, y = beside(left).alias("x"), beside(right).alias("y")
    stars = x.union(y).where("near and node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    pairs = x.join(
        y.hint("merge"),
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.node") < F.col("y.node"))
        & ~(F.col("x.near") & F.col("y.near"))
        & similar(F.col("x.content"), F.col("y.content")),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return stars.union(pairs)
