import re
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import corpus
from tallyhouse.sources.scratch import materialize
from tests.llm.support import documents, make_edge_case_documents, read
from tests.llm.test_packing import count_sequences, reference_pieces
from tests.llm.test_simhash import brute_force_simhash
from tests.support import assert_same_rows, make_dataframe, collect_rows


def run_by_stage(spark, data_dir: str):
    """Run and check the pipeline, returning each stage's (doc_id, text) input and the final output."""
    df = corpus.documents(spark, data_dir)
    stage_inputs = []
    expected_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        stage_inputs.append(collect_rows(df.select("doc_id", "text")))
        df = materialize(stage(spark, df, data_dir))
    count_sequences(df, 2048)
    pieces_df = df.select("doc_id", "piece", "start", "length", "ids")
    assert_same_rows(
        pieces_df, reference_pieces(stage_inputs[-1], "word_bpe_49k.json", 2048)
    )
    return stage_inputs, df


def test_every_stage_takes_effect(spark, sample_dir):
    (raw, non_toxic, deduplicated, redacted, mixed), packed_df = run_by_stage(
        spark, sample_dir
    )
    labels = read(sample_dir, "labels", "doc_id", "toxic", "quality")
    non_toxic_by_id = dict(non_toxic)
    assert set(non_toxic) < set(raw)
    assert all(doc_id in non_toxic_by_id for doc_id, toxic, _ in labels if not toxic)
    # Low-quality documents can be labelled toxic even when no abusive words remain.
    is_dropped = [
        doc_id not in non_toxic_by_id
        for doc_id, toxic, is_readable in labels
        if toxic and is_readable
    ]
    assert sum(is_dropped) >= 0.97 * len(is_dropped)
    assert sorted(dict(deduplicated)) == sorted(
        {min_doc_id for _, _, min_doc_id in brute_force_simhash(non_toxic)}
    )
    secret_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    assert dict(redacted) == {
        doc_id: secret_pattern.sub("[REDACTED]", text) for doc_id, text in deduplicated
    }
    assert dict(redacted) != dict(deduplicated)
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), packed_df)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, is_empty):
    docs_df = documents(spark, []) if is_empty else make_edge_case_documents(spark)
    label_rows = [] if is_empty else [(1, 0), (4, None), (None, 1)]
    labels_df = make_dataframe(spark, label_rows, "doc_id long, toxic int")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    _, packed_df = run_by_stage(spark, str(tmp_path))
    assert packed_df.isEmpty() == is_empty
