"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

Features are the frequencies of selected words and word prefixes in a text. The score is their
weighted sum, and ordered thresholds map it to grades:
``P(grade > g) = logistic(score - threshold[g])``. Weights are non-negative, so polite words cannot
offset abusive ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import WORD_PATTERN, let, ngrams, sanitize_text
from tallyhouse.llm.words import (
    EncodedWords,
    dictionary_encode_words,
    apply_text_udf,
    iter_chunk_slices,
    sizes_to_offsets,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate

# Prefixes of these lengths are used as features alongside whole words, to cover inflections.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Rates are per this many words. Also added to the length, so one word can't dominate a short text.
_RATE_WORDS = 100
# Long texts use their highest-scoring window of this many words, so length cannot dilute abuse.
_PASSAGE_WORDS = 500
# Texts with a feature must exceed the mean grade by this many standard errors (trend) and standard
# deviations (effect size). In a large sample, even common words can pass the trend test alone.
_MIN_TREND, _MIN_EFFECT = 4.0, 0.25
_L1_PENALTY, _L2_PENALTY = 0.02, 0.002


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``thresholds`` between ascending ``grades`` and one weight per feature."""

    grades: Sequence[int]
    thresholds: Sequence[float] = ()
    features: Sequence[str] = ()
    weights: Sequence[float] = ()

    def score(self, text: Column) -> Column:
        features = pa.array(self.features, pa.string())
        weights = np.append(self.weights, 0.0)
        return apply_text_udf(
            lambda texts: _max_passage_scores(texts, features, weights), text, "double"
        )

    def chance_of(self, grade: int, score: Column) -> Column:
        """Return the probability that the grade is at least ``grade``."""
        n_lower = sum(model_grade < grade for model_grade in self.grades)
        if n_lower in (0, len(self.grades)):
            return F.lit(float(n_lower == 0))
        return 1 / (1 + F.exp(self.thresholds[n_lower - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        grade_pairs = zip(self.grades, self.grades[1:])
        terms = (
            (higher - lower) * self.chance_of(higher, score)
            for lower, higher in grade_pairs
        )
        return sum(terms, F.lit(float(self.grades[0])))


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, toxic_grade: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``p_toxic`` and ``toxic`` for each row.

    A text is toxic if ``P(grade >= toxic_grade) > 0.5``. Null or empty text gets the minimum score
    of 0. Long text is not truncated, and duplicate rows are preserved. Other columns are ignored,
    and empty input produces empty output. No shuffle is required.
    """
    scored = docs.select("doc_id", model.score(sanitize_text()).alias("score"))
    p_toxic = model.chance_of(toxic_grade, F.col("score"))
    return scored.select(
        "doc_id",
        model.expected_grade(F.col("score")).alias("expected_severity"),
        p_toxic.alias("p_toxic"),
        (p_toxic > 0.5).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, toxic_grade: int = 1
) -> DataFrame:
    """Filter out the rows that ``grade_toxicity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(
        model.chance_of(toxic_grade, model.score(sanitize_text())) <= 0.5
    )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 1_000,
) -> SeverityModel:
    """Fit a model on the documents whose ``doc_id`` has an integer ``grade`` in ``labels``.

    Trains on a deterministic sample of at most ``max_examples`` documents. Spark counts features
    and selects the ``max_features`` most strongly associated with higher grades; only that sparse
    matrix is collected. Null grades are ignored, and duplicate ids take their highest grade. With
    fewer than two distinct grades, the model always predicts the only grade, or 0 if there is none.
    """
    examples = _sample_examples(docs, labels, max_examples)
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = sorted(grade_counts)
    if len(grades) < 2:
        return SeverityModel(grades or [0])
    sample_grades = np.repeat(grades, [grade_counts[grade] for grade in grades])
    features = _select_features(
        examples, sample_grades.mean(), sample_grades.var(), max_features
    )

    def compute_feature_rates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            yield _feature_rates(chunk, features)

    schema = "grade bigint, columns array<bigint>, rates array<double>"
    rows = examples.mapInArrow(compute_feature_rates, schema).toArrow()
    levels = np.searchsorted(grades, rows["grade"].to_numpy())
    row = pc.list_parent_indices(rows["columns"].combine_chunks()).to_numpy()
    column, rate = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "rates")
    )
    weights, thresholds = _fit_ordinal_regression(
        row, column, rate, levels, len(features)
    )
    nonzero = weights > 0
    return SeverityModel(
        grades,
        thresholds.tolist(),
        features.filter(nonzero).to_pylist(),
        weights[nonzero].tolist(),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text`` and ``grade`` for training, removing near-duplicate texts."""
    grade = F.max(F.col("grade").cast("long")).alias("grade")
    labels = labels.dropna(subset=["doc_id", "grade"]).groupBy("doc_id").agg(grade)
    labels, n_labels = materialize_and_aggregate(labels, F.count("*"))
    # Downsample by hash first, so the single task that applies the limit receives few rows.
    bucket = F.pmod(F.xxhash64("doc_id"), max(n_labels, 1))
    sample = (
        labels.filter(bucket < max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, max_examples), "doc_id"
    )
    texts = texts.groupBy("doc_id", "grade").agg(F.max(sanitize_text()).alias("text"))
    texts = materialize(texts)

    # Near-duplicates share most of their smallest shingle hashes; credit each to the lowest doc_id.
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    hashes = let(
        words, lambda col: F.transform(ngrams(col, 5), lambda ngram: F.xxhash64(ngram))
    )
    min_hashes = F.explode_outer(F.slice(F.sort_array(hashes), 1, 8)).alias("mark")
    min_doc_id = F.min("doc_id").over(Window.partitionBy("grade", "mark"))
    canonical_docs = (
        texts.select("doc_id", "grade", min_hashes)
        .select("doc_id", (F.col("doc_id") == min_doc_id).cast("int").alias("owns"))
        .groupBy("doc_id")
        .agg(F.avg("owns").alias("owned"))
        .filter(F.col("owned") > 0.5)
    )
    canonical_docs = broadcast_if_small(materialize(canonical_docs), max_examples)
    return texts.join(canonical_docs, "doc_id", "left_semi").select("text", "grade")


def _select_features(
    examples: DataFrame, mean: float, variance: float, limit: int
) -> pa.Array:
    """Select the features with the highest Cochran-Armitage trend statistic across grades."""

    def compute_feature_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            words = _tokenize_words(chunk["text"])
            grades = chunk["grade"].to_numpy()
            doc_idx, word_idx, _ = _count_pairs(_text_indices(words), words.numbers)
            for encoded in map(
                pc.dictionary_encode, _extract_word_features(words.distinct)
            ):
                row, column, _ = _count_pairs(
                    doc_idx, encoded.indices.to_numpy()[word_idx]
                )
                n_docs = np.bincount(column, minlength=len(encoded.dictionary))
                excess = np.bincount(column, grades[row] - mean, len(n_docs)).astype(
                    np.float64
                )
                names = encoded.dictionary.cast(pa.string())
                yield pa.record_batch(
                    {"feature": names, "n_docs": n_docs, "excess": excess}
                )

    trend = F.sum("excess") / F.sqrt(F.sum("n_docs") * float(variance))
    effect = F.sum("excess") / F.sum("n_docs") / float(variance) ** 0.5
    top_features = (
        examples.mapInArrow(
            compute_feature_stats, "feature string, n_docs bigint, excess double"
        )
        .groupBy("feature")
        .agg(F.round(trend, 6).alias("trend"), effect.alias("effect"))
        .filter((F.col("trend") >= _MIN_TREND) & (F.col("effect") >= _MIN_EFFECT))
        .orderBy(F.desc("trend"), "feature")
        .limit(limit)
    )
    return pa.array([row.feature for row in top_features.collect()], pa.string())


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def _tokenize_words(texts: pa.Array) -> EncodedWords:
    """Split into lowercase alphanumeric words, running the slow regex once per distinct token."""
    tokens = dictionary_encode_words(pc.ascii_split_whitespace(texts))
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+", " "
    )
    words = dictionary_encode_words(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
    )
    words_by_token = pa.LargeListArray.from_arrays(words.bounds, words.numbers).take(
        tokens.numbers
    )
    offsets = words_by_token.offsets.to_numpy()[tokens.bounds]
    return EncodedWords(words.distinct, words_by_token.values.to_numpy(), offsets)


def _extract_word_features(words: pa.Array) -> list[pa.Array]:
    """Return each word's features: the word itself and its length-tagged prefixes."""
    stems = ((n, pc.utf8_slice_codeunits(words, 0, n)) for n in _STEM_LENGTHS)
    return [words, *(pc.binary_replace_slice(stem, 0, 0, f"{n}:") for n, stem in stems)]


def _feature_indices(words: pa.Array, features: pa.Array) -> list[np.ndarray]:
    """Return the index in ``features`` of each word and prefix, or -1 if it is absent."""
    vocabulary = features.cast(words.type)
    return [
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        for terms in _extract_word_features(words)
    ]


def _text_indices(words: EncodedWords) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _feature_rates(examples: pa.RecordBatch, features: pa.Array) -> pa.RecordBatch:
    words = _tokenize_words(examples["text"])
    text_indices = _text_indices(words)
    feature_ids = [
        column[words.numbers] for column in _feature_indices(words.distinct, features)
    ]
    doc_idx, column, count = _count_pairs(
        np.concatenate([text_indices[ids >= 0] for ids in feature_ids]),
        np.concatenate([ids[ids >= 0] for ids in feature_ids]),
    )
    rate = count * _RATE_WORDS / (np.diff(words.bounds)[doc_idx] + _RATE_WORDS)
    offsets = np.searchsorted(doc_idx, np.arange(len(examples) + 1)).astype(np.int32)
    columns, rates = (
        pa.ListArray.from_arrays(offsets, values) for values in (column, rate)
    )
    return pa.record_batch(
        {"grade": examples["grade"], "columns": columns, "rates": rates}
    )


def _max_passage_scores(
    texts: pa.Array, features: pa.Array, weights: np.ndarray
) -> np.ndarray:
    words = _tokenize_words(texts)
    word_weights = sum(
        weights[column] for column in _feature_indices(words.distinct, features)
    )
    starts = np.flatnonzero((word_weights > 0)[words.numbers])
    doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    # Only passages starting at a word with positive weight are needed to find the maximum.
    ends = np.searchsorted(
        starts, np.minimum(starts + _PASSAGE_WORDS, words.bounds[doc_idx + 1])
    )
    prefix_sums = sizes_to_offsets(word_weights[words.numbers[starts]])
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, prefix_sums[ends] - prefix_sums[:-1])
    n_words = np.minimum(np.diff(words.bounds), _PASSAGE_WORDS)
    return np.round(max_scores, 6) * _RATE_WORDS / (n_words + _RATE_WORDS)


def _fit_ordinal_regression(
    row: np.ndarray,
    column: np.ndarray,
    rate: np.ndarray,
    levels: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the penalized likelihood with Rprop (Riedmiller and Braun, 1993).

    The parameters are the weights, the first threshold and the log gaps between thresholds. This
    parameterization keeps the thresholds ordered.
    """
    n_levels = levels.max() + 1

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, (first_threshold, *log_gaps) = np.split(params, [n_features])
        return weights, np.cumsum([first_threshold, *np.exp(log_gaps)])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack(params)
        scores = np.bincount(row, rate * weights[column], len(levels))
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        cdf_lo, cdf_hi = (
            0.5 + 0.5 * np.tanh((cutpoints[levels + n] - scores) / 2) for n in (0, 1)
        )
        gap_term = (1 / np.expm1(np.diff(cutpoints)))[levels]
        threshold_grad = (
            np.bincount(levels, cdf_lo + gap_term, n_levels)[1:]
            + np.bincount(levels, cdf_hi - 1 - gap_term, n_levels)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
        weight_grad = np.bincount(column, rate * (1 - cdf_lo - cdf_hi)[row], n_features)
        return np.concatenate(
            [weight_grad + _L1_PENALTY + _L2_PENALTY * weights, gap_grad]
        )

    params = np.zeros(n_features + n_levels - 1)
    lower_bounds = np.where(np.arange(len(params)) < n_features, 0, -np.inf)
    step_sizes = np.full(len(params), 0.1)
    prev_direction = np.zeros(len(params))
    max_step = 1.0
    while True:
        direction = -np.sign(compute_gradient(params))
        direction[(params == lower_bounds) & (direction < 0)] = 0
        if np.max(step_sizes * np.abs(direction)) < 1e-3:
            return unpack(params)
        # Decay the maximum step size to guarantee termination.
        max_step *= 0.99
        sign_changed = direction * prev_direction < 0
        step_factors = np.select(
            [sign_changed, direction * prev_direction > 0], [0.5, 1.2], 1
        )
        step_sizes = np.minimum(step_sizes * step_factors, max_step)
        prev_direction = np.where(sign_changed, 0, direction)
        params = np.maximum(params + step_sizes * prev_direction, lower_bounds)
