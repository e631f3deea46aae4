import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import resolve_tokenizer_path
from tallyhouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    fix_dominant_sets,
    pack,
    plan_sequences,
)
from tallyhouse.llm.pieces import tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_pieces(rows, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece, start, len(chunk), chunk.tobytes()))
    return pieces


def count_sequences(packed_df, capacity: int) -> int:
    """Count sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def min_sequence_count(counts: Counter, capacity: int) -> int:
    lengths = sorted(counts.elements(), reverse=True)

    @cache
    def search(n_placed: int, free_space: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(free_space)
        length = lengths[n_placed]
        options = [
            (*free_space[:i], free - length, *free_space[i + 1 :])
            for i, free in enumerate(free_space)
        ]
        options = [option for option in options if min(option) >= 0] + [
            (*free_space, capacity - length)
        ]
        return min(search(n_placed + 1, tuple(sorted(option))) for option in options)

    return search(0, ())


def test_packs_entire_corpus_with_near_minimal_padding(spark, sample_dir):
    packed_df = queries.best_fit_packing(spark, sample_dir)
    rows = read(sample_dir, "documents", "doc_id", "text")
    expected = reference_pieces(rows, "word_bpe_49k.json", 2048)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        count_sequences(packed_df, 2048)
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_sequences(spark, name, by_word):
    pieces_df = tokenize_into_pieces(
        make_edge_case_documents(spark), resolve_tokenizer_path(name), 128, 0, by_word
    )
    packed_df = pack(with_clashing_columns(pieces_df), 128)
    count_sequences(packed_df, 128)
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    placements = collect_rows(
        packed_df.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    actual = [
        (*row, sequences[seq_id][4 * offset : 4 * (offset + row[3])])
        for *row, seq_id, offset in placements
    ]
    assert_same_rows(actual, reference_pieces(EDGE_CASE_ROWS, name, 128))


def test_splits_only_documents_over_capacity(spark):
    docs_df = documents(spark, [(1, "a " * 7), (2, "a " * 8)])
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path("word_bpe_49k.json"), 8, 0, by_word=True
    )
    assert_same_rows(pieces_df.drop("ids"), [(1, 0, 0, 8), (2, 0, 0, 8), (2, 1, 8, 1)])


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 8, 0
    )
    assert collect_rows(assemble_sequences(pack(pieces_df, 8))) == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(make_dataframe(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 10)


def test_packing_is_independent_of_row_order(spark):
    pieces_df = make_dataframe(
        spark, [(n, 0, 7 if n % 3 else n % 50 + 1) for n in range(3000)], PIECES_SCHEMA
    )
    assert_same_rows(pack(pieces_df, 50), pack(pieces_df.repartition(5), 50))


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, set_sizes = random.Random(0), Counter()
    for _ in range(3000):
        capacity = rng.randint(6, 40)
        min_length = rng.choice([1, capacity // 5 + 1, capacity // 4 + 1])
        counts = Counter(
            rng.choices(range(min_length, capacity * 2 // 3 + 1), k=rng.randint(1, 10))
        )
        fixed_patterns, remaining_counts = fix_dominant_sets(counts, capacity)
        n_fixed = sum(pattern.n_sequences for pattern in fixed_patterns)
        assert n_fixed + min_sequence_count(
            remaining_counts, capacity
        ) == min_sequence_count(counts, capacity)
        set_sizes.update(
            sum(copies for _, copies in pattern.runs) for pattern in fixed_patterns
        )
    assert set(set_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(1)
    for _ in range(300):
        lengths = rng.choices(rng.sample(range(1, 31), 6), k=80)
        free_space = []
        for length in sorted(lengths, reverse=True):
            best_fit = min((free for free in free_space if free >= length), default=30)
            if best_fit in free_space:
                free_space.remove(best_fit)
            free_space.append(best_fit - length)
        patterns = best_fit_decreasing(Counter(lengths), 30)
        assert sorted(p.room for p in patterns for _ in range(p.n_sequences)) == sorted(
            free_space
        )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(2)
    counts = {
        length: rng.randint(1, 10**12 // (length + 100)) for length in range(1, 2049)
    }
    patterns = plan_sequences(counts, 2048)
    placed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.room
            == 2048 - sum(length * copies for length, copies in pattern.runs)
            >= 0
        )
        for length, copies in pattern.runs:
            placed_counts[length] += copies * pattern.n_sequences
    assert placed_counts == counts
    assert len(patterns) <= 3 * 2048
