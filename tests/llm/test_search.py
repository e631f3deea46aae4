import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, sql
from tallyhouse.llm.search import quantize, top_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    collect_rows,
)

INTEGER_VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_exact_top_k_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, sample_dir), sql.EXACT_TOP_K, sample_dir
    )


@pytest.mark.parametrize("shape", ["ties", "long and short", "copies", "doubles"])
def test_multi_block_search_matches_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    skewed = rng.normal(size=(900, 8)) * rng.lognormal(2, 1, (900, 1)) / np.arange(1, 9)
    vectors = {
        "ties": rng.integers(-1, 2, (900, 8)),
        "long and short": skewed.astype(np.int64),
        "copies": skewed.astype(np.int64)[
            np.where(np.arange(900) % 3, np.arange(900), 1)
        ],
        "doubles": skewed,
    }[shape]
    schema = (
        INTEGER_VECTORS_SCHEMA.replace("<bigint>", "<double>")
        if shape == "doubles"
        else INTEGER_VECTORS_SCHEMA
    )
    items_df = make_dataframe(spark, enumerate(vectors.tolist()), schema)
    result_df = top_inner_products(
        items_df.filter("vec_id % 4 = 0"), items_df, 5, max_block_values=8 * 150
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(0, 900, 4), 5))


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.5]),
        (0, [1.0, 0.5]),
        (1, [-0.001, 0.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    raw_df = make_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    items_df = with_clashing_columns(
        raw_df.withColumn("vector", quantize(F.col("embedding"), 64))
    )
    result_df = top_inner_products(
        items_df.filter("vec_id IN (0, 4, 6)"), items_df, 20, max_block_values=4
    )
    assert_same_rows(
        result_df, [(0, 1, 2, 2048), (0, 2, 2, 2048), (0, 3, 3, 0), (0, 4, 1, -64)]
    )


def test_scores_beyond_double_precision_are_exact(spark):
    items_df = make_dataframe(
        spark,
        [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])],
        INTEGER_VECTORS_SCHEMA,
    )
    assert collect_rows(top_inner_products(items_df.limit(1), items_df, 1)) == [
        (0, 1, 2, 2**60 + 2)
    ]


def test_handles_empty_inputs_and_self_matches(spark):
    single_df = make_dataframe(spark, [(0, [0, 0])], INTEGER_VECTORS_SCHEMA)
    empty_df = make_dataframe(spark, [], INTEGER_VECTORS_SCHEMA)
    for inputs in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert collect_rows(top_inner_products(*inputs, 3)) == []
    assert collect_rows(
        top_inner_products(single_df, single_df, 3, skip_own_id=False)
    ) == [(0, 1, 0, 0)]
