"""One-to-one pairing of opposite amounts within small independent groups.

The pairing rule is sequential: rows are taken in order, and each unpaired row
takes the first unpaired row that fits.  Rows whose amounts or dates lie too far
apart can never be paired, not even through others, so the rows first fall into
groups at the gaps between sorted distinct amounts (and dates) that are wider
than the tolerance.  The rule then runs over each group while the sorted rows
stream through the tasks.

A busy owner's amounts may leave no gaps.  Such a group is cut into bands of
amounts that are worked on apart.  Rows within reach of another band start as
open, and so does every row that an open row might take; what the rule decides
without them holds whatever the other bands do, because those pairs are each
other's first choice.  The open rows are few and lie around the cuts.  Without
the decided ones they fall into small groups of their own, over which the rule
runs once more.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import ship_package
from flowlens.sources.tables import materialise

# Opposite-amount test: |a + b| <= ATOL + RTOL * |reference amount|.
ATOL = 1e-8
RTOL = 1e-5

#: Rows of a band of amounts; a single amount is never cut.
BAND_ROWS = 50_000

#: Rows of a group read at a time; those out of reach of the next ones are let go.
READ_ROWS = 50_000

ORDER = ("tx_date", "tx_id", "ingest_seq", "account_id")
GROUP = ("cluster", "band", "since")
LEG = "struct<account_id:string,tx_id:string,customer_id:string>"

FREE, TAKEN, OPEN = range(3)


def _split(rows: DataFrame, keys: list[str], value: str, gap: Column, name: str) -> DataFrame:
    """Number the distinct ``value``s of each key by the lowest one that no gap separates them from."""
    ordered = Window.partitionBy(*keys).orderBy(value)
    starts = F.when(F.lag(value).over(ordered).isNull() | gap, F.col(value))
    return rows.withColumn("_start", starts).withColumn(name, F.max("_start").over(ordered)).drop("_start")


def split_by_amount(legs: DataFrame, key: str, band_rows: int | None) -> DataFrame:
    """Add ``cluster``, the group of near absolute amounts a leg belongs to, its
    ``band`` of about ``band_rows`` rows within (None: one band), and ``bands``,
    all bands with amounts in its reach.

    Groups with only credits or only debits are dropped; zero counts as both.
    Windows run over distinct amounts, so a busy key's repeats cost one row.
    """
    sizes = legs.groupBy(key, F.abs("amount").alias("size")).agg(
        F.max(F.col("amount") >= -ATOL).alias("credit"), F.max(F.col("amount") <= ATOL).alias("debit"), F.count("*").alias("_rows")
    )
    before = F.lag("size").over(Window.partitionBy(key).orderBy("size"))
    # Twice the tolerance, so that rounding cannot part two amounts that fit.
    clusters = _split(sizes, [key], "size", F.col("size") - before > 2 * (ATOL + RTOL * F.col("size")), "cluster")
    whole = Window.partitionBy(key, "cluster")
    useful = clusters.withColumn("_both", F.max("credit").over(whole) & F.max("debit").over(whole)).filter("_both")
    if band_rows is None:
        useful = useful.withColumn("band", F.lit(0)).withColumn("bands", F.array(F.lit(0)))
    else:
        lower = F.sum("_rows").over(whole.orderBy("size").rowsBetween(Window.unboundedPreceding, -1))
        useful = useful.withColumn("band", F.coalesce(F.floor(lower / band_rows), F.lit(0)).cast("int"))
        # On this scale the tolerance is 10,000 at every amount; two rows that fit lie well within 30,000.
        scale = (F.log(F.col("size") + ATOL / RTOL) * (10_000 / RTOL)).cast("bigint")
        near = whole.orderBy(scale).rangeBetween(-30_000, 30_000)
        useful = useful.withColumn("bands", F.sequence(F.min("band").over(near), F.max("band").over(near)))
    useful = useful.select(key, "size", "cluster", "band", "bands")
    return legs.withColumn("size", F.abs("amount")).join(useful, [key, "size"]).drop("size")


def split_by_date(legs: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Add ``since``: the first date of the run of dates, at most ``days`` apart, a leg belongs to."""
    dates = legs.select(*keys, "tx_date").distinct()
    before = F.lag("tx_date").over(Window.partitionBy(*keys).orderBy("tx_date"))
    return legs.join(_split(dates, keys, "tx_date", F.datediff("tx_date", before) > days, "since"), [*keys, "tx_date"])


def grouped_legs(legs: DataFrame, key: str, days: int | None, band_rows: int | None, guests: bool = False) -> DataFrame:
    """Legs as ``owner`` (the ``key``), its groups, the columns of ``ORDER``,
    ``amount``, ``customer`` and ``edge``: whether another band is in reach.

    With ``guests`` a leg also comes into every other band in its reach, with ``edge`` true there only.
    """
    legs = legs.select(F.col(key).alias("owner"), *ORDER, "amount", F.col("customer_id").alias("customer"))
    near = split_by_amount(legs, "owner", band_rows)
    edge = F.size("bands") > 1
    if guests:
        near = near.withColumn("_home", F.col("band")).withColumn("band", F.explode("bands"))
        edge = F.col("band") != F.col("_home")
    near = near.withColumn("edge", edge)
    near = near.withColumn("since", F.lit(None).cast("date")) if days is None else split_by_date(near, ["owner", "cluster", "band"], days)
    return near.select("owner", *GROUP, *ORDER, "amount", "customer", "edge")


def _first_choices(i: int, rows: list, state: list[int], places: dict, amounts: list[float], heads: dict, days: int | None):
    """Places of the first free row that fits row ``i`` and of the first open one before it (or None)."""
    day, amount, account, *_ = rows[i]
    reach = 2 * (ATOL + RTOL * abs(amount))
    free, open_ = None, None
    for other in amounts[bisect_left(amounts, -amount - reach) : bisect_right(amounts, reach - amount)]:
        if abs(amount + other) > ATOL + RTOL * abs(other if days is None else amount):
            continue
        line, at = places[other], heads[other]
        while at < len(line) and (
            state[line[at]] == TAKEN or (line[at] <= i if days is None else rows[line[at]][0] < day - days)
        ):
            at += 1  # out of reach of all later rows as well
        heads[other] = at
        for place in range(at, len(line)):
            j = line[place]
            if (free is not None and j > free) or (days is not None and rows[j][0] > day + days):
                break
            if state[j] == TAKEN or j == i or (days is not None and rows[j][2] == account):
                continue
            if state[j] == FREE:
                free = j
                break
            open_ = j if open_ is None else min(open_, j)
    return free, open_ if free is None or (open_ is not None and open_ < free) else None


def sweep(rows: Iterable[tuple], days: int | None) -> Iterator[tuple[tuple, tuple | None]]:
    """The sequential rule over (day, amount, account, edge, ...) rows in
    processing order: each pair of rows, and each row left open with None.

    With ``days``, a row takes the first free row (earlier or later) of another
    account within that many days, the tolerance relative to itself, and only
    rows of these days are held.  Without, it takes the first free later row,
    the tolerance relative to that one.  Without rows at an ``edge`` none stays open.
    """
    rows, held, state, done, more = iter(rows), [], [], 0, True
    while more:
        new = list(islice(rows, None if days is None else READ_ROWS))
        more = len(new) == READ_ROWS and days is not None
        held += new
        state += [OPEN if row[3] else FREE for row in new]
        # Rows whose last possible partners have been read.
        ready = bisect_left(held, held[-1][0] - days, key=lambda row: row[0]) if more else len(held)
        if ready <= done and more:
            continue
        places = defaultdict(list)
        for j, row in enumerate(held):
            places[row[1]].append(j)
        amounts, heads = sorted(places), dict.fromkeys(places, 0)
        for i in range(done, ready):
            if state[i] == TAKEN:
                continue
            free, open_ = _first_choices(i, held, state, places, amounts, heads, days)
            if state[i] == FREE and open_ is None:
                if free is not None:
                    state[i] = state[free] = TAKEN
                    yield held[i], held[free]
                continue
            state[i] = OPEN
            if free is not None:
                state[free] = OPEN
        gone = bisect_left(held, held[ready][0] - days, key=lambda row: row[0]) if more else len(held)
        yield from ((row, None) for row, kind in zip(held[:gone], state) if kind == OPEN)
        held, state, done = held[gone:], state[gone:], ready - gone


def pair_rows(rows: list[tuple[int, float, str]], days: int | None) -> list[tuple[int, int]]:
    """Positions of the pairs that the rule finds among (day, amount, account) rows."""
    return [(one[4], other[4]) for one, other in sweep(((*row, False, i) for i, row in enumerate(rows)), days)]


def run_over_groups(legs: DataFrame, found_in: Callable[[Iterator[dict]], Iterator[tuple]], schema: str, types: list[pa.DataType]) -> DataFrame:
    """Call ``found_in(rows)`` for every group of :func:`grouped_legs` and collect the rows it yields.

    ``rows`` are a group's legs in processing order, as dictionaries, and stream by.
    """
    spark = legs.sparkSession
    ship_package(spark)
    names = [field.split()[0] for field in schema.split(", ")]
    keys = ("owner", *GROUP)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        found: list[tuple] = []
        for _, group in groupby(rows, key=lambda row: tuple(row[n] for n in keys)):
            for result in found_in(group):
                found.append(result)
                if len(found) >= 10_000:
                    yield batch_of(found)
                    found = []
        if found:
            yield batch_of(found)

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return legs.repartition(width, *keys).sortWithinPartitions(*keys, *ORDER).mapInArrow(run, schema)


def run_rule(legs: DataFrame, days: int | None) -> DataFrame:
    """Pairs (``legs``) and open rows (``legs`` null) of all groups, each with the seeking or open row."""

    def found_in(rows: Iterator[dict]) -> Iterator[tuple]:
        plain = ((r["tx_date"].toordinal(), r["amount"], r["account_id"], r["edge"], r) for r in rows)
        for one, other in sweep(plain, days):
            both = other and [{"account_id": r["account_id"], "tx_id": r["tx_id"], "customer_id": r["customer"]} for r in (one[4], other[4])]
            yield *(one[4][c] for c in ("owner", *ORDER, "amount", "customer")), both

    schema = f"owner string, tx_date date, tx_id string, ingest_seq bigint, account_id string, amount double, customer_id string, legs array<{LEG}>"
    leg_type = pa.struct([(n, pa.string()) for n in ("account_id", "tx_id", "customer_id")])
    types = [pa.string(), pa.date32(), pa.string(), pa.int64(), pa.string(), pa.float64(), pa.string(), pa.list_(leg_type)]
    return run_over_groups(legs, found_in, schema, types)


def connected_legs(rows: list[tuple], days: int | None) -> list[int]:
    """For each (day, amount, account) row, in processing order, the number of
    the set of rows it could pair with, directly or through others (-1: none).

    Rows of one amount and account that a row could pair with lie next to each
    other, and each such neighbourhood is joined once.
    """
    lines: dict[float, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
    for i, (_, amount, account) in enumerate(rows):
        lines[amount][account if days is not None else ""].append(i)
    amounts, above, joined = sorted(lines), list(range(len(rows))), [False] * len(rows)

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    paired = [False] * len(rows)
    for i, (day, amount, account) in enumerate(rows):
        reach = 2 * (ATOL + RTOL * abs(amount))
        for other in amounts[bisect_left(amounts, -amount - reach) : bisect_right(amounts, reach - amount)]:
            if abs(amount + other) > ATOL + RTOL * max(abs(amount), abs(other)):
                continue
            for theirs, line in lines[other].items():
                if days is not None and theirs == account:
                    continue
                first = 0 if days is None else bisect_left(line, day - days, key=lambda j: rows[j][0])
                last = len(line) if days is None else bisect_right(line, day + days, key=lambda j: rows[j][0])
                if first == last or line[first:last] == [i]:
                    continue
                paired[i] = paired[line[first]] = True
                above[top(i)] = top(line[first])
                for place in range(last - 1, first, -1):
                    if joined[line[place]]:
                        break  # with all before it that lie in reach
                    paired[line[place]] = joined[line[place]] = True
                    above[top(line[place])] = top(line[place - 1])
    return [top(i) if paired[i] else -1 for i in range(len(rows))]


def pairing_groups(legs: DataFrame, key: str, days: int | None) -> DataFrame:
    """The legs that could pair with another, in the columns of
    :func:`grouped_legs`; legs that no chain of possible pairs connects lie in different groups."""

    def found_in(group: Iterator[dict]) -> Iterator[tuple]:
        rows = list(group)
        for row, number in zip(rows, connected_legs([(r["tx_date"].toordinal(), r["amount"], r["account_id"]) for r in rows], days)):
            if number >= 0:
                yield tuple({**row, "band": number}.values())

    near = grouped_legs(legs, key, days, None)
    kinds = {"string": pa.string(), "double": pa.float64(), "int": pa.int32(), "date": pa.date32(), "bigint": pa.int64(), "boolean": pa.bool_()}
    schema = ", ".join(f"{name} {kind}" for name, kind in near.dtypes)
    return run_over_groups(near, found_in, schema, [kinds[kind] for _, kind in near.dtypes])


def sequential_pairs(legs: DataFrame, key: str, days: int | None) -> DataFrame:
    """Run the rule (see :func:`sweep`) over the ``legs`` of every ``key``.

    One row per pair: the key as ``owner``, the seeking leg's processing order
    as ``s``, and both ``legs``.  The result is a written table.
    """
    found = materialise(run_rule(grouped_legs(legs, key, days, BAND_ROWS), days), "pairs")
    pairs, rest = found.where("legs is not null"), found.where("legs is null")
    if not rest.isEmpty():
        around_cuts = run_rule(grouped_legs(rest, "owner", days, None), days)
        pairs = pairs.union(materialise(around_cuts, "pairs-around-cuts"))
    return pairs.select("owner", F.struct(*ORDER).alias("s"), "legs")


def rank_within(spark: SparkSession, df: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``rank0``: 0-based position of each row inside its ``group`` by
    the orderable column ``order`` (unique within a group).

    Rows are range-partitioned on ``(group, order)``, so one large group is
    spread over many tasks; each task numbers its rows, and per
    ``(group, partition)`` offsets — a table no larger than groups ×
    partitions — turn the local numbers into group-wide ones.
    """
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    numbered = (
        df.repartitionByRange(n, group, order)
        .sortWithinPartitions(group, order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = materialise(numbered, "ranked")
    pieces = numbered.groupBy(group, "_pid").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return (
        numbered.join(offsets.select(group, "_pid", "_first", "_off"), [group, "_pid"])
        .withColumn("rank0", F.col("_off") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_off")
    )
