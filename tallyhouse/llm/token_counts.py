"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. Viterbi search then tracks only
the best score and its token count at each position, with no full lattice, backpointers or ids.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.words import (
    WordCache,
    dictionary_encode_words,
    apply_text_udf,
    cache_per_worker,
    iter_chunk_slices,
    sizes_to_offsets,
)

# The unigram whitespace marker, and the penalty on the minimum piece score for unknown characters.
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
# Multiples of this step sum exactly in floating point, so ties between paths hold at any position.
_SCORE_STEP = 2**-8

# Characters per window. Each has a few matches, so this bounds the matches held in memory.
_WINDOW_SIZE = 2**16
# Valid text never contains a lone surrogate, so no piece can match across this separator.
_SEPARATOR = "\ud800"


def mark_spaces(text: str) -> str:
    """Replace spaces with the whitespace marker and prepend one to non-empty text."""
    return text and SPACE + text.replace(" ", SPACE)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Distinct pieces and their scores. ``byte_fallback`` encodes unknown characters as bytes."""

    pieces: Sequence[str]
    scores: Sequence[float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer from a SentencePiece model.

        BPE models can also be loaded, but their scores are only merge ranks; see
        ``scored_by_rank``.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        all_ids = list(range(len(model)))
        ids = [
            i
            for i in all_ids
            if not any(is_special(i) for is_special in special_checks)
        ]
        has_bytes = any(model.is_byte(all_ids))
        return cls(
            model.id_to_piece(ids), model.get_score(ids), has_bytes, model.normalize
        )

    def scored_by_rank(self) -> "UnigramVocabulary":
        """Return a copy whose scores are Zipf log-probabilities derived from the piece ranks.

        Summing raw merge ranks favors many early pieces over one late piece, which greatly
        overestimates the BPE token count. These scores approximate a BPE encoder closely.
        """
        ranks = 1 + np.argsort(np.argsort(np.negative(self.scores), kind="stable"))
        scores = -np.log(ranks * np.sum(1 / ranks))
        return replace(
            self, scores=(np.round(scores / _SCORE_STEP) * _SCORE_STEP).tolist()
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including duplicates, without a shuffle.

    Counts the tokens in the highest-scoring segmentation. As in the reference tokenizers, only a
    strictly better path replaces the current one, so ties favor the longer final piece. An
    out-of-vocabulary character counts as one token per byte; without byte fallback, each run of
    them counts as one token. Null or empty text has zero tokens, and long text is not truncated.
    Other columns are ignored, and empty input produces empty output.

    Scores accumulate in double precision and reset wherever all paths converge, so rounding error
    does not build up over a text.
    """
    get_counter = cache_per_worker(docs.sparkSession, _TokenCounter(vocabulary))
    n_tokens = apply_text_udf(
        lambda texts: get_counter().count(texts), sanitize_text(), "bigint"
    )
    return docs.select("doc_id", n_tokens.alias("n_tokens"))


class _LatticeEdges(NamedTuple):
    """Edges between text positions, each spanning a vocabulary piece or an unknown character."""

    start: np.ndarray
    end: np.ndarray
    gain: np.ndarray
    is_unknown: np.ndarray


class _TokenCounter:
    def __init__(self, vocabulary: UnigramVocabulary):
        pieces = vocabulary.pieces
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(pieces):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._lengths = np.array(list(map(len, pieces)))
        self._scores = np.array(vocabulary.scores, dtype=np.float64)
        self._normalize = vocabulary.normalize
        self._byte_fallback = vocabulary.byte_fallback
        # Words can be tokenized independently if no piece or unknown run crosses a word boundary.
        marks_spaces = SPACE in pieces and " " not in vocabulary.normalize("a b")
        self._by_word = marks_spaces and not any(
            SPACE in piece.lstrip(SPACE) for piece in pieces
        )
        self._cache = WordCache(self._count_each)

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = pa.array(
            (self._normalize(text.as_py()) for text in texts), pa.string()
        )
        if not self._by_word:
            return self._count_each(normalized).to_numpy()
        delimited = pc.replace_substring(normalized, SPACE, f" {SPACE}")
        delimited_runs = pc.replace_substring(delimited, f"{SPACE} ", SPACE)
        words = dictionary_encode_words(pc.split_pattern(delimited_runs, " "))
        counts = self._cache.values_of(words.distinct).to_numpy()
        return np.diff(sizes_to_offsets(counts[words.numbers])[words.bounds])

    def _count_each(self, words: pa.Array) -> pa.Array:
        counts = np.empty(len(words), np.int32)
        for chunk in iter_chunk_slices(words, _WINDOW_SIZE):
            counts[chunk] = self._search(words[chunk].to_pylist())
        return pa.array(counts)

    def _search(self, words: list[str]) -> np.ndarray:
        """Return the number of tokens on each word's Viterbi path.

        All paths go through the positions that no piece spans, so the segments between them are
        independent. The search is vectorized across segments, even within a single long word.
        """
        joined = _SEPARATOR.join([*words, ""])
        codepoints = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        is_word_char = codepoints != ord(_SEPARATOR)
        n_bytes = np.searchsorted([0, 0x80, 0x800, 0x10000], codepoints, side="right")

        best_scores = np.where(np.roll(is_word_char, 1), -np.inf, 0.0)
        n_pieces = np.zeros(len(codepoints), np.int32)
        ends_unknown, is_interior = np.zeros((2, len(codepoints)), bool)
        for offset in range(0, len(codepoints), _WINDOW_SIZE):
            edges = self._steps(joined, is_word_char, offset)
            is_interior[self._inner_places(edges, offset)] = True
            for start, end, gain, is_unknown in _group_edges_by_depth(
                edges, is_interior, offset
            ):
                score = np.where(is_interior[start], best_scores[start], 0) + gain
                is_better = score > best_scores[end]
                start = start[is_better]
                end = end[is_better]
                is_unknown = is_unknown[is_better]
                unknown_cost = (
                    n_bytes[start] if self._byte_fallback else ~ends_unknown[start]
                )
                n_before = np.where(is_interior[start], n_pieces[start], 0)
                best_scores[end] = score[is_better]
                n_pieces[end] = n_before + np.where(is_unknown, unknown_cost, 1)
                ends_unknown[end] = is_unknown
        return np.diff(
            np.cumsum(np.where(is_interior, 0, n_pieces))[~is_word_char], prepend=0
        )

    def _steps(
        self, joined: str, is_word_char: np.ndarray, offset: int
    ) -> _LatticeEdges:
        """Return edges for pieces and unknown characters starting in the window at ``offset``."""
        is_word_char = is_word_char[offset : offset + _WINDOW_SIZE]
        matches = self._automaton.iter(
            joined[offset : offset + _WINDOW_SIZE + self._lengths.max()]
        )
        last, piece = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        start = last + 1 - self._lengths[piece]
        start, last, piece = (
            values[start < _WINDOW_SIZE] for values in (start, last, piece)
        )
        unknown = np.setdiff1d(
            np.flatnonzero(is_word_char), start[start == last], assume_unique=True
        )
        unknown_scores = np.full(len(unknown), self._scores.min() - _UNKNOWN_PENALTY)
        return _LatticeEdges(
            np.concatenate([start, unknown]) + offset,
            np.concatenate([last, unknown]) + offset + 1,
            np.concatenate([self._scores[piece], unknown_scores]),
            np.repeat([False, True], [len(piece), len(unknown)]),
        )

    def _inner_places(self, edges: _LatticeEdges, offset: int) -> np.ndarray:
        """Return the positions where ``edges`` make the search depend on earlier state."""
        size = _WINDOW_SIZE + self._lengths.max() + 1
        bounds = edges.start + 1 - offset, edges.end - offset
        n_opened, n_closed = (
            np.bincount(positions, minlength=size) for positions in bounds
        )
        spanned = np.flatnonzero(np.cumsum(n_opened - n_closed)) + offset
        # Without byte fallback, consecutive unknown characters merge into one token.
        return (
            spanned
            if self._byte_fallback
            else np.append(spanned, edges.start[edges.is_unknown])
        )


def _group_edges_by_depth(
    edges: _LatticeEdges, is_interior: np.ndarray, offset: int
) -> Iterator[_LatticeEdges]:
    """Yield a window's edges grouped by start position within their segment, in ascending order."""
    is_interior = is_interior[offset : offset + _WINDOW_SIZE]
    positions = np.arange(len(is_interior))
    segment_positions = positions - np.maximum.accumulate(
        np.where(is_interior, 0, positions)
    )
    depth = segment_positions[edges.start - offset].astype(np.uint16)
    order = np.argsort(depth, kind="stable")
    sorted_fields = [values[order] for values in edges]
    for start, stop in pairwise(sizes_to_offsets(np.bincount(depth)).tolist()):
        yield _LatticeEdges(*(values[start:stop] for values in sorted_fields))
