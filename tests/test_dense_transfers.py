"""Busy customers whose amounts leave no gaps: cut into bands, pairs stay those of the plain rule.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from test_robustness import plain_pairs

from flowlens.operators import matching
from flowlens.operators.contested import candidate_counts, contested_legs

START = dt.date(2024, 1, 1)


def dense_rows(seed, n, days=60, lowest=2_000.0, cents=300):
    """(day, amount, account) rows in processing order; neighbouring cents lie within the tolerance."""
    draw = random.Random(seed)
    rows = [
        (draw.randrange(days), round(draw.choice([1, -1]) * (lowest + draw.randrange(cents) / 100), 2), draw.choice("abc"))
        for _ in range(n)
    ]
    return sorted(rows, key=lambda row: row[0])


def frame(spark, rows, link=None):
    feed = [
        ("busy", account, f"t{i:06d}", START + dt.timedelta(day), amount, link, i, "x")
        for i, (day, amount, account) in enumerate(rows)
    ]
    schema = "customer_id string, account_id string, tx_id string, tx_date date, amount double, transfer_link_id string, ingest_seq bigint, band string"
    return spark.createDataFrame(feed, schema)


@pytest.mark.parametrize("days", [0, 2])
def test_rows_read_in_pieces_pair_alike(monkeypatch, days):
    monkeypatch.setattr(matching, "READ_ROWS", 7)
    for seed in range(60):
        rows = dense_rows(seed, 80, days=15, cents=4)
        assert matching.pair_rows(rows, days) == plain_pairs(rows, days)


@pytest.mark.parametrize("days", [None, 2])
def test_rows_decided_beside_a_cut_hold_whatever_lies_beyond(days):
    for seed in range(150):
        rows = dense_rows(seed, 60, days=12, cents=8)
        cut = 2_000.035
        pairs, left = [], []
        for above in (False, True):
            band = [(*row, abs(abs(row[1]) - cut) < 0.03, i) for i, row in enumerate(rows) if (abs(row[1]) > cut) == above]
            for one, other in matching.sweep(band, days):
                if other is None:
                    left.append(one[4])
                else:
                    pairs.append((one[4], other[4]))
        left.sort()
        pairs += [(left[i], left[j]) for i, j in matching.pair_rows([rows[i] for i in left], days)]
        assert sorted(pairs) == sorted(plain_pairs(rows, days))


@pytest.mark.parametrize("key, days", [("customer_id", 2), ("transfer_link_id", None)])
def test_a_busy_group_is_spread_and_pairs_alike(spark, monkeypatch, key, days):
    monkeypatch.setattr(matching, "BAND_ROWS", 100)
    rows = dense_rows(3, 3_000)
    legs = frame(spark, rows, link="L")
    bands = matching.grouped_legs(legs, key, days, matching.BAND_ROWS).groupBy("cluster", "band").agg(F.count("*"), F.sum(F.col("edge").cast("int"))).collect()
    assert len({b.cluster for b in bands}) == 1 and len(bands) > 20
    assert max(b[2] for b in bands) < 150
    found = matching.sequential_pairs(legs, key, days).select("legs.tx_id").collect()
    pairs = [tuple(int(t[1:]) for t in r.tx_id) for r in found]
    assert sorted(pairs) == sorted(plain_pairs(rows, days))


def test_candidates_are_counted_across_bands(spark, monkeypatch):
    rows = dense_rows(4, 600, days=10)
    expected = {f"t{i:06d}": n for i, n in enumerate(candidate_counts(rows, 2)) if n > 1}
    monkeypatch.setattr(matching, "BAND_ROWS", 40)
    found = contested_legs(spark, frame(spark, rows)).collect()
    assert {r.tx_id: r.candidates for r in found} == expected


def test_one_amount_in_any_number_pairs_in_linear_time():
    n = 200_000
    rows = [(i // 1_000, 5.0 if i % 2 else -5.0, "ab"[i % 2]) for i in range(n)]
    assert matching.pair_rows(rows, 2) == [(i, i + 1) for i in range(0, n, 2)]


def test_varied_amounts_pair_in_linear_time():
    draw = random.Random(1)
    rows = [(i // 2_000, draw.choice([1, -1]) * draw.randrange(100_000, 104_000) / 100, draw.choice("ab")) for i in range(200_000)]
    taken = [i for pair in matching.pair_rows(rows, 2) for i in pair]
    assert len(taken) == len(set(taken)) > len(rows) / 2


@pytest.mark.parametrize("days", [None, 1])
def test_connected_legs_are_those_a_chain_of_possible_pairs_joins(days):
    for seed in range(200):
        rows = dense_rows(seed, 25, days=20, cents=6, lowest=1_000.0)
        reached = {i: {i} for i in range(len(rows))}
        for i in range(len(rows)):
            for j in range(i):
                if matching.pair_rows([rows[j], rows[i]], days):
                    joint = reached[i] | reached[j]
                    for k in joint:
                        reached[k] = joint
        found = matching.connected_legs(rows, days)
        for i in range(len(rows)):
            assert (found[i] == -1) == (len(reached[i]) == 1)
            if found[i] >= 0:
                assert {j for j, number in enumerate(found) if number == found[i]} == reached[i]
