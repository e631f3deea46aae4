from collections import Counter

import pytest

from tallyhouse.llm import presets, queries
from tallyhouse.llm.mixing import measure, plan_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udf_or_cartesian,
    documents,
    make_edge_case_documents,
    read,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget, total_weight = source_sizes.total() - sum(
            targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        targets |= {source: 3.0 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_valid_mix_report(report, rows) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    source_sizes, sampled_words = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    actual = collect_rows(report)
    assert_same_rows([row[:4] for row in actual], expected)
    for _, size, _, _, n_words, source, repeats in actual:
        assert n_words == size * repeats and 0 <= repeats <= 3
        sampled_words[source] += n_words
    max_doc_size = max(size for _, size, _ in doc_sizes)
    assert abs(sampled_words.total() - source_sizes.total()) <= max_doc_size / 2
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size
        for source in source_sizes
    )


def test_mix_meets_source_targets(spark, sample_dir):
    report = queries.source_mixing(spark, sample_dir)
    assert_valid_mix_report(
        report, read(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert_no_python_udf_or_cartesian(report)


def test_mix_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark, (20, "", "only empty"))
    mix = presets.plan_source_mix(docs)
    assert_valid_mix_report(mix.account(), [*EDGE_CASE_ROWS, (20, "", "only empty")])
    mixed = mix.apply(docs)
    assert mixed.dtypes == docs.dtypes
    repeat_counts = collect_rows(mix.account().select("doc_id", "source", "repeats"))
    expected = [
        (doc_id, source)
        for doc_id, source, repeats in repeat_counts
        for _ in range(repeats)
    ]
    assert_same_rows(mixed.select("doc_id", "source"), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_corpus_produces_empty_mix(spark, rows):
    mix = presets.plan_source_mix(documents(spark, rows))
    assert_same_rows(
        mix.account(), [(doc_id, 0, 0, 0.0, 0, "web", 0) for doc_id, _ in rows]
    )
    assert mix.apply(documents(spark, rows)).isEmpty()


def test_schedule_uses_weighted_fair_queueing_regardless_of_partition_count(
    spark, configure
):
    rows = [
        (i, "w " * (i % 5 + 1), ["hot", "hot", "cold", "unlisted"][i % 4])
        for i in range(800)
    ]
    weights = make_dataframe(
        spark, [("hot", 1.0), ("cold", 4.0), ("unlisted", None)], WEIGHTS_SCHEMA
    )
    columns = "before", "finish", "size", "source", "epoch", "doc_id"

    def collect_schedule(seed: int) -> list[tuple]:
        mix = plan_mix(
            measure(documents(spark, rows)), weights, budget_share=0.5, seed=seed
        )
        return sorted(collect_rows(mix.schedule.select(*columns)))

    baseline = collect_schedule(0)
    scheduled_words = Counter()
    targets = {"hot": 240, "cold": 960}
    for offset, virtual_finish_time, size, source, epoch, _ in baseline:
        assert (
            offset == scheduled_words.total()
            and epoch == scheduled_words[source] // 600
        )
        scheduled_words[source] += size
        assert virtual_finish_time == pytest.approx(
            scheduled_words[source] / targets[source]
        )
        assert abs(scheduled_words["hot"] - scheduled_words.total() / 5) <= 5
    assert abs(scheduled_words.total() - 1200) <= 2.5
    assert [row[1] for row in baseline] == sorted(row[1] for row in baseline)
    configure({"spark.sql.shuffle.partitions": 3})
    assert collect_schedule(0) == baseline != collect_schedule(1)
