import math
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import resolve_tokenizer_path
from tallyhouse.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    read,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


def reference_token_counts(vocabulary: UnigramVocabulary, rows) -> list[tuple]:
    min_score = min(vocabulary.scores)
    byte_pieces = [(f"<0x{n:02X}>", min_score) for n in range(256)]
    pieces = [
        ("<unk>", min_score),
        *byte_pieces,
        *zip(vocabulary.pieces, vocabulary.scores),
    ]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return [
        (doc_id, len(model.tokenize(vocabulary.normalize(text or ""))))
        for doc_id, text, *_ in rows
    ]


def test_corpus_counts_match_unigram_tokenizer(spark, sample_dir, vocabulary):
    rows = read(sample_dir, "documents", "doc_id", "text")
    expected = reference_token_counts(vocabulary.scored_by_rank(), rows)
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_rank_based_scores_approximate_bpe_token_count(spark, sample_dir):
    encoder = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    bpe_total = sum(
        len(encoder.encode(text)) for (text,) in read(sample_dir, "documents", "text")
    )
    actual_total = sum(
        n_tokens
        for _, n_tokens in collect_rows(queries.token_counts(spark, sample_dir))
    )
    assert actual_total == pytest.approx(bpe_total, rel=0.02)


def test_rank_based_scores_form_order_preserving_distribution():
    bpe_vocab = UnigramVocabulary(["a", "b", "ab", "ba"], [-7.0, -1e9, -1.0, -7.0])
    probabilities = [math.exp(score) for score in bpe_vocab.scored_by_rank().scores]
    assert probabilities == pytest.approx([6 / 25, 3 / 25, 12 / 25, 4 / 25], rel=0.002)


@pytest.mark.parametrize("by_rank", [False, True])
def test_handles_edge_case_rows(spark, vocabulary, by_rank):
    vocabulary = vocabulary.scored_by_rank() if by_rank else vocabulary
    counts_df = count_tokens(make_edge_case_documents(spark), vocabulary)
    assert_same_rows(counts_df, reference_token_counts(vocabulary, EDGE_CASE_ROWS))
    assert collect_rows(count_tokens(documents(spark, []), vocabulary)) == []


def test_text_without_spaces_is_tokenized_across_windows(spark, vocabulary):
    rows = [
        (1, "".join(generate_text(30_000, seed=1).split())),
        (2, "a" + "=" * 70_000),
    ]
    rows.append((3, "漢字🙂information" * 6000))
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(counts_df, reference_token_counts(vocabulary, rows))


def test_counts_match_sentencepiece_in_unigram_mode(spark, vocabulary):
    # These four bytes set the model's type to unigram.
    proto = (
        resolve_tokenizer_path("piece_bpe_32k.model").read_bytes() + b"\x12\x02\x18\x01"
    )
    model = SentencePieceProcessor(model_proto=proto)
    rows = [
        (doc_id, text)
        for doc_id, text, _ in EDGE_CASE_ROWS
        if text and len(text) < 1000
    ]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(
        counts_df, [(doc_id, len(model.encode(text))) for doc_id, text in rows]
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces(spark):
    piece_scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
    tied_vocab = UnigramVocabulary(list(piece_scores), list(piece_scores.values()))
    assert collect_rows(count_tokens(documents(spark, [(1, "abc")]), tied_vocab)) == [
        (1, 3)
    ]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "letters, unknown", [("abc", "c"), ("abc▁", "c"), ("abc", "c▁")]
)
def test_handles_tied_scores_and_unknown_characters(
    spark, byte_fallback, letters, unknown
):
    rng = random.Random(1)
    random_pieces = (
        "".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(60)
    )
    prefixed_pieces = (
        "▁" * rng.choice([0, 0, 1, 2]) + piece for piece in random_pieces
    )
    pieces = sorted({"▁", *prefixed_pieces}.difference(unknown))
    scores = [-float(rng.randint(1, 3)) for _ in pieces]
    tied_vocab = UnigramVocabulary(pieces, scores, byte_fallback)
    rows = [
        (doc_id, "".join(rng.choices("aaabbbcc  é🙂", k=rng.randint(0, 40))))
        for doc_id in range(400)
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), tied_vocab),
        reference_token_counts(tied_vocab, rows),
    )
