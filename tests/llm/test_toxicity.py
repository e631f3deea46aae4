import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.toxicity import drop_toxic, fit_severity_model, grade_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows

GRADES_SCHEMA = "doc_id bigint, grade int"


def generate_toxic_text(grade: int, seed: int) -> str:
    """Generate text with synthetic insults whose count or severity increases with the grade."""
    rng = random.Random(seed)
    n_mild, n_severe = {0: (0, 0), 1: (2, 0), 2: (5, 0), 4: (2, 3)}[grade]
    insults = ["Dorbish"] * n_mild + [
        f"grux{rng.choice(['ed', 'ing', 'y'])}!" for _ in range(n_severe)
    ]
    words = generate_text(80, seed).split() + insults
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    grades = [(n, [0, 0, 0, 1, 2, 4][n % 6]) for n in range(100, 700)]
    # Near-duplicates of a single toxic document make it overrepresented in the labels.
    near_duplicates = [
        (n, f"{generate_toxic_text(4, 0)} pleasant meadow {n}")
        for n in range(1000, 1400)
    ]
    docs_df = make_edge_case_documents(
        spark,
        *((n, generate_toxic_text(grade, n)) for n, grade in grades),
        *near_duplicates,
    )
    edge_case_grades = [
        (None, 4),
        (1, 0),
        (2, 0),
        (6, 0),
        (7, 0),
        (8, None),
        (9, 0),
        (9, 0),
        (55, 4),
    ]
    labels_df = make_dataframe(
        spark,
        [*grades, *edge_case_grades, *((n, 4) for n, _ in near_duplicates)],
        GRADES_SCHEMA,
    )
    return fit_severity_model(docs_df, with_clashing_columns(labels_df))


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    docs_df = corpus.documents(spark, large_dir)
    labels_df = corpus.labels(spark, large_dir).withColumnRenamed("toxic", "grade")
    fitted_model = fit_severity_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    # Exclude low-quality documents labelled toxic from recall: half have no abusive words left.
    eval_labels_df = labels_df.filter("doc_id % 3 = 0 AND (grade = 0 OR quality = 1)")
    held_out_df = grade_toxicity(docs_df, fitted_model).join(eval_labels_df, "doc_id")
    rejection_rates = dict(
        collect_rows(
            held_out_df.groupBy("grade").agg(F.avg(F.col("toxic").cast("int")))
        )
    )
    assert rejection_rates[1] >= 0.97 and rejection_rates[0] <= 0.003


def test_predicted_severity_matches_held_out_grades(spark, model):
    assert list(model.grades) == [0, 1, 2, 4]
    assert model.thresholds[0] < model.thresholds[1] < model.thresholds[2]
    grades = {doc_id: model.grades[doc_id % 4] for doc_id in range(2000, 2100)}
    docs_df = documents(
        spark,
        [
            (doc_id, generate_toxic_text(grade, doc_id))
            for doc_id, grade in grades.items()
        ],
    )
    for doc_id, severity, _, toxic in collect_rows(
        grade_toxicity(docs_df, model, toxic_grade=2)
    ):
        assert abs(severity - grades[doc_id]) < 0.3 and toxic == (grades[doc_id] >= 2)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert (
        drop_toxic(documents(spark, [(1, "pleasant meadow " * 50)]), model).count() == 1
    )


def test_keeps_edge_case_rows_and_detects_toxicity_in_long_text(spark, model):
    long_toxic_text = generate_text(50_000, 1) + " grux gruxing dorbish" * 8
    docs_df = make_edge_case_documents(
        spark,
        (30, long_toxic_text),
        (31, generate_toxic_text(1, 31)),
        (31, generate_toxic_text(1, 31)),
    )
    expected = [(doc_id, False) for doc_id, *_ in EDGE_CASE_ROWS] + [
        (30, True),
        (31, True),
        (31, True),
    ]
    assert_same_rows(grade_toxicity(docs_df, model).select("doc_id", "toxic"), expected)
    assert_same_rows(drop_toxic(docs_df, model), make_edge_case_documents(spark))
    assert collect_rows(grade_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "grades, severity",
    [([], 0.0), ([(1, 0)], 0.0), ([(1, 2)], 2.0), ([(1, 0), (2, 0), (3, 1)], 1 / 3)],
)
def test_insufficient_labels_yield_constant_severity(spark, grades, severity):
    docs_df = documents(spark, [(1, "a"), (2, None), (3, "c")])
    scored_df = grade_toxicity(
        docs_df,
        fit_severity_model(docs_df, make_dataframe(spark, grades, GRADES_SCHEMA)),
    )
    assert [row[1] for row in collect_rows(scored_df)] == pytest.approx(
        [severity] * 3, abs=0.01
    )
