"""Transfer legs that had several possible partners, for review of the pairing."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import matching
from flowlens.operators.matching import ATOL, RTOL, grouped_legs, run_over_groups, sequential_pairs
from flowlens.operators.transfers import (
    METHOD_AMOUNT_DATE,
    METHOD_LINK,
    amount_date_legs,
    link_legs,
)
from flowlens.sources.tables import materialise


def candidate_counts(rows: list[tuple[int, float, str]], days: int | None) -> list[int]:
    """For each (day, amount, account) row, in processing order, the number of
    rows it would be paired with if the two were alone.

    Rows are counted by amount in sorted lists, so equal amounts in any number
    cost a binary search each and no pair is written down.
    """
    every: dict[float, list[int]] = defaultdict(list)
    same_account: dict[tuple, list[int]] = defaultdict(list)
    for i, (day, amount, account) in enumerate(rows):
        place = i if days is None else day
        every[amount].append(place)
        same_account[amount, account].append(place)
    amounts = sorted(every)

    def between(places: list[int], first: int, last: int) -> int:
        return bisect_right(places, last) - bisect_left(places, first)

    counts = []
    for i, (day, amount, account) in enumerate(rows):
        reach, found = 2 * (ATOL + RTOL * abs(amount)), 0
        for other in amounts[bisect_left(amounts, -amount - reach) : bisect_right(amounts, reach - amount)]:
            gap = abs(amount + other)
            if days is not None:  # either row may seek the other
                if gap <= ATOL + RTOL * max(abs(amount), abs(other)):
                    window = (day - days, day + days)
                    found += between(every[other], *window) - between(same_account.get((other, account), []), *window)
                continue
            if gap <= ATOL + RTOL * abs(amount):  # the tolerance follows the later row of the two
                found += between(every[other], 0, i - 1)
            if gap <= ATOL + RTOL * abs(other):
                found += between(every[other], i + 1, len(rows))
        counts.append(found)
    return counts


def _several_candidates(legs: DataFrame, key: str, days: int | None) -> DataFrame:
    """Legs with at least two candidates, and how many.  Each band of amounts also
    sees the legs of other bands in its reach, and counts for its own."""

    def found_in(group: Iterator[dict]):
        rows = list(group)
        plain = [(r["tx_date"].toordinal(), r["amount"], r["account_id"]) for r in rows]
        for row, candidates in zip(rows, candidate_counts(plain, days)):
            if candidates > 1 and not row["edge"]:
                yield row["customer"], row["account_id"], row["tx_id"], candidates

    schema = "customer_id string, account_id string, tx_id string, candidates bigint"
    near = grouped_legs(legs, key, days, matching.BAND_ROWS, guests=True)
    return run_over_groups(near, found_in, schema, [pa.string()] * 3 + [pa.int64()])


def _partners(pairs: DataFrame) -> DataFrame:
    """Each paired leg with the other leg of its pair."""
    one, other = F.col("legs")[0], F.col("legs")[1]
    both = F.array(F.struct(one.alias("leg"), other.alias("partner")), F.struct(other.alias("leg"), one.alias("partner")))
    return pairs.select(F.explode(both).alias("p")).select(
        F.col("p.leg.account_id").alias("account_id"),
        F.col("p.leg.tx_id").alias("tx_id"),
        F.col("p.partner.account_id").alias("partner_account_id"),
        F.col("p.partner.tx_id").alias("partner_tx_id"),
    )


def contested_legs(spark: SparkSession, clean: DataFrame, tolerance_days: int = 2) -> DataFrame:
    """Legs with two or more candidates under the link rule or the amount and
    date rule, with the partner the rule gave them (null if left over).

    Legs paired by link take no part in the second rule.
    """
    linked = link_legs(clean)
    by_link = _partners(sequential_pairs(linked, "transfer_link_id", None))
    rest = materialise(amount_date_legs(clean, by_link), "contested-legs")
    by_amount = _partners(sequential_pairs(rest, "customer_id", tolerance_days))
    found = None
    for legs, key, days, partners, method in (
        (linked, "transfer_link_id", None, by_link, METHOD_LINK),
        (rest, "customer_id", tolerance_days, by_amount, METHOD_AMOUNT_DATE),
    ):
        several = _several_candidates(legs, key, days).join(partners, ["account_id", "tx_id"], "left").select(
            "customer_id",
            "account_id",
            "tx_id",
            F.lit(method).alias("method"),
            "candidates",
            "partner_account_id",
            "partner_tx_id",
        )
        found = several if found is None else found.unionByName(several)
    return found
