"""Test the generic operators against plain Python references, using skewed inputs."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import epoch_micros, time_slot
from tallyhouse.operators import joins
from tallyhouse.operators.hot_keys import HOT_KEY_SETTING, apply_with_skew_handling
from tallyhouse.operators.ordering import (
    Timeline,
    TimelineByMinute,
    with_previous,
    with_previous_by_range,
)
from tallyhouse.operators.quantiles import (
    compute_medians,
    percentile_position,
    select_order_statistics,
)
from tallyhouse.operators.sizing import TASK_ROWS_SETTING
from tallyhouse.operators.time_windows import trailing_counts
from tests.support import assert_same_rows, final_plan, make_dataframe, collect_rows

EPOCH = datetime(1970, 1, 1)


def test_time_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2022, 3, 13, 2, 30, 0, 1),
        datetime(2022, 11, 6, 1, 30),
        EPOCH - timedelta(microseconds=1),
        datetime.min,
        datetime.max,
    ]
    time_col = F.col("time")
    result_df = make_dataframe(spark, zip(timestamps), "time timestamp_ntz").select(
        epoch_micros(time_col), time_slot(time_col, 30)
    )
    assert collect_rows(result_df) == [
        (
            (ts - EPOCH) // timedelta(microseconds=1),
            (ts - EPOCH) // timedelta(minutes=30),
        )
        for ts in timestamps
    ]


def test_time_slot_length_must_divide_day_evenly(spark):
    with pytest.raises(ValueError):
        time_slot(F.col("time"), 7)


def test_lookup_join_enables_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000).selectExpr("if(id % 10 > 0, 0, id) AS key", "id")
    counts_df = df.groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))

    assert "skew=true" not in final_plan(aggregate_by_key(df.join(counts_df, "key")))
    assert "skew=true" in final_plan(
        aggregate_by_key(joins.lookup_join(df, counts_df, ["key"]))
    )


def test_broadcast_respects_size_limits(spark, configure):
    # Nothing fits this auto-broadcast threshold, so any broadcast comes from the operator.
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    df, lookup_df = spark.range(100), spark.range(5)

    for n_rows, is_broadcast in ((5, True), (10**9, False)):
        joined_df = joins.lookup_join(
            df, joins.broadcast_if_small(lookup_df, n_rows), ["id"]
        )
        candidates_df, unmatched_df = joins.split_by_bloom_filter(
            df, lookup_df, n_rows, ["id"]
        )
        assert ("Broadcast" in final_plan(joined_df)) == is_broadcast
        assert (candidates_df.count(), unmatched_df.count()) == (
            (5, 95) if is_broadcast else (100, 0)
        )


def test_rejects_mismatched_join_key_types(spark):
    bigint_df = spark.range(3)
    int_df = spark.range(3).selectExpr("int(id) AS id")
    with pytest.raises(TypeError):
        joins.lookup_join(bigint_df, int_df, ["id"])
    with pytest.raises(TypeError):
        joins.split_by_bloom_filter(bigint_df, int_df, 3, ["id"])


def test_heavily_loaded_bloom_filter_has_no_false_negatives(spark):
    n_keys = 4_000_000
    df = spark.range(n_keys - 50_000, n_keys + 50_000)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, spark.range(n_keys), n_keys, ["id"]
    )

    assert 50_000 <= candidates_df.count() < 51_000
    assert candidates_df.count() + unmatched_df.count() == 100_000
    assert unmatched_df.filter(F.col("id") < n_keys).isEmpty()


def test_skew_handling_routes_each_row_to_exactly_one_plan(spark, configure):
    configure({HOT_KEY_SETTING: 1000})
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    routed_df = apply_with_skew_handling(
        spark.range(30_000).selectExpr(key_expr),
        ["key"],
        together=lambda df: df.withColumn("plan", F.lit("together")),
        spread_out=lambda df: df.withColumn("plan", F.lit("spread out")),
    )
    assert_same_rows(
        routed_df.groupBy("plan").count(),
        [("together", 10_000), ("spread out", 20_000)],
    )


def test_skew_handling_isolates_hot_key_with_auto_broadcast_disabled(spark, configure):
    configure({HOT_KEY_SETTING: 25, "spark.sql.autoBroadcastJoinThreshold": -1})
    routed_df = apply_with_skew_handling(
        spark.range(1000).selectExpr("greatest(id, 99) AS key"),
        ["key"],
        together=lambda df: df.withColumn("plan", F.lit("together")),
        spread_out=lambda df: df.withColumn("plan", F.lit("spread out")),
    )
    assert_same_rows(
        routed_df.groupBy("plan").count(), [("together", 900), ("spread out", 100)]
    )


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, configure, n_rows):
    configure({HOT_KEY_SETTING: 250, TASK_ROWS_SETTING: 1000})

    def with_partition_id(df):
        return df.withColumn("task", F.spark_partition_id())

    df = spark.range(n_rows).selectExpr("id DIV 2 AS key")
    counts_df = (
        apply_with_skew_handling(df, ["key"], with_partition_id, with_partition_id)
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in collect_rows(counts_df)]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 1300


def test_finds_previous_rows_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3000).selectExpr(
        "if(id % 4 > 0, NULL, id % 40) AS key", "0 AS at", "id"
    )
    actual_df, expected_df = (
        lag_fn(df, ["key"], ["at", "id"]).select("key", "id", "previous.*")
        for lag_fn in (with_previous_by_range, with_previous)
    )
    assert_same_rows(actual_df, expected_df)


def test_exact_quantiles(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(2000)],
        "within one band": [10**9 + rng.randrange(500) for _ in range(1001)],
        "extremes": [-(2**63), 0, 0, 2**63 - 1],
        "copies": [7] * 100,
        "single": [-3],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows = make_dataframe(spark, rows, "key string, value bigint")
    percentiles = (1, 50, 99, 100)

    quantiles_df = select_order_statistics(
        rows, ["key"], "value", {f"p{p}": percentile_position(p) for p in percentiles}
    )
    assert_same_rows(
        quantiles_df,
        [
            (
                key,
                len(values),
                *(
                    sorted(values)[math.ceil(len(values) * p / 100) - 1]
                    for p in percentiles
                ),
            )
            for key, values in groups.items()
        ],
    )
    assert_same_rows(
        compute_medians(rows, ["key"], "value", "median"),
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("timeline", [Timeline, TimelineByMinute])
def test_trailing_counts(spark, timeline):
    rng = random.Random(0)
    times_by_key = defaultdict(list)
    for _ in range(1000):
        offset = timedelta(
            minutes=rng.randrange(-90, 90), microseconds=rng.choice([0, 0, 1])
        )
        times_by_key[rng.choice([1, 1, 1, 2, rng.randrange(50)])].append(EPOCH + offset)
    df = make_dataframe(
        spark,
        [(k, ts) for k in times_by_key for ts in times_by_key[k]],
        "k bigint, at timestamp_ntz",
    )
    window = timedelta(minutes=20)

    assert_same_rows(
        trailing_counts(df, timeline(["k"], ["at"]), 20),
        [
            (
                key,
                ts,
                times.count(ts),
                sum(ts - window < other_ts <= ts for other_ts in times),
            )
            for key, times in times_by_key.items()
            for ts in set(times)
        ],
    )
