"""Tests that compare sketch estimates and samples with exact results."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.estimates import queries, sampling, sketches, sql
from tallyhouse.sources import dataset
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "rough_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowd(spark):
    """Return transactions whose sender cardinality exceeds the capacity of every sketch.

    Each of the two currencies has 300,000 senders, 100,000 of which appear in both. There are
    enough partitions to trigger a two-level sketch merge.
    """
    return spark.range(600_000, numPartitions=1200).selectExpr(
        "if(id < 300000, id, id - 100000) + 1 AS account_number_from",
        "if(id % 3 = 0, 7, if(id % 150 = 1, 8, if(id % 300 = 2, 9, id + 10))) AS account_number_to",
        "if(id < 300000, 'A', 'B') AS currency_code",
        "'done' AS status",
        "'transfer' AS transaction_type",
        f"{2**60} + id AS amount",
        "TIMESTAMP_NTZ '2022-10-01 12:00:00' AS transaction_dt",
    )


def is_close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_approx_active_accounts_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(sql.EXACT_ACTIVE_ACCOUNTS, data_dir))
    }
    estimates = collect_rows(queries.approx_active_accounts(spark, data_dir))

    assert_same_rows([row[:3] for row in estimates], exact)
    assert all(is_close(row[3], exact[row[:3]], exact[row[:3]]) for row in estimates)


def test_stored_sketches_handle_late_and_duplicate_rows(spark, crowd, tmp_path):
    store = sketches.SenderSketches(spark, str(tmp_path))
    store.add(crowd.filter("account_number_from % 3 > 0"))
    store.add(crowd.filter("account_number_from % 3 < 2"))

    assert store.accounts_where(F.lit(True)) == pytest.approx(500_000, rel=0.05)
    assert store.accounts_where(F.col("currency_code") == "A") == pytest.approx(
        300_000, rel=0.05
    )
    assert [len(row[2]) < 17_000 for row in collect_rows(store.table.read())] == [
        True,
        True,
    ]


def test_approx_currency_overlap_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(run_sql(sql.EXACT_CURRENCY_OVERLAP, data_dir))
    }
    estimates = collect_rows(queries.approx_currency_overlap(spark, data_dir))

    assert_same_rows([row[:2] for row in estimates], exact)
    for currency_a, currency_b, approx_union, approx_overlap in estimates:
        n_union, n_overlap = exact[currency_a, currency_b]
        assert is_close(approx_union, n_union, n_union) and is_close(
            approx_overlap, n_overlap, n_union
        )


def test_currency_overlap_above_sketch_capacity(crowd):
    [(_, _, approx_union, approx_overlap)] = collect_rows(
        sketches.currency_overlap(crowd)
    )
    assert is_close(approx_union, 500_000, 500_000) and is_close(
        approx_overlap, 100_000, 500_000
    )


def test_approx_amount_quantiles_within_rank_tolerance(spark, data_dir):
    groups = {
        row[:2]: row[2] for row in collect_rows(run_sql(sql.SORTED_AMOUNTS, data_dir))
    }

    estimates = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(v)) for key, v in groups.items()]
    )
    for currency, transaction_type, size, *quantiles in estimates:
        amounts = groups[currency, transaction_type]
        tolerance = 0.001 * size + 1
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(amounts, amount) + 1
            max_rank = bisect.bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_amount_quantiles_above_sketch_capacity(crowd):
    for currency, _, size, *quantiles in collect_rows(sketches.amount_quantiles(crowd)):
        min_amount = 2**60 + (0 if currency == "A" else 300_000)
        ranks = [amount - min_amount for amount in quantiles]
        assert ranks == pytest.approx(
            [0.5 * size, 0.9 * size, 0.99 * size], abs=0.001 * size
        )


def test_approx_heavy_accounts_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(run_sql(sql.ROWS_PER_ACCOUNT, data_dir))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_heavy_accounts(spark, data_dir))
    }

    assert {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    } <= set(estimates)
    for key, (estimate, n_total) in estimates.items():
        count, total = exact[key]
        assert n_total == total and count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total


def test_heavy_accounts_above_sketch_capacity(crowd):
    assert {
        row[:2]: row[2] for row in collect_rows(sketches.heavy_accounts(crowd))
    } == {
        ("receiver", 7): pytest.approx(200_000, abs=600),
        ("receiver", 8): pytest.approx(4000, abs=600),
    }


def test_audit_sample_is_stratified_unbiased_and_deterministic(spark, data_dir):
    strata = defaultdict(list)
    for row in collect_rows(run_sql(sql.SAMPLED_POPULATION, data_dir)):
        strata[row[3], row[8].date()].append(row)

    sample = collect_rows(queries.audit_sample(spark, data_dir))
    sample_sizes = Counter((row[3], row[8].date()) for row in set(sample))
    assert sample_sizes == {key: min(len(rows), 20) for key, rows in strata.items()}
    in_first_half = []
    for row in sample:
        stratum = strata[row[3], row[8].date()]
        size = len(stratum)
        position = stratum.index(row[:9])
        assert row[9:] == (size, size / min(size, 20))
        if size > 20:
            in_first_half.append(position < size / 2)
    n_sampled = len(in_first_half)
    assert abs(sum(in_first_half) - n_sampled / 2) <= 0.03 * n_sampled + 2 * math.sqrt(
        n_sampled
    )

    repartitioned_df = dataset.transactions(spark, data_dir).repartition(5)
    assert_same_rows(sampling.audit_sample(repartitioned_df), sample)
