"""Detect license names and notices using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to an inverted index of the templates. Each hit
votes for a diagonal: its document position minus its template position. A verbatim copy puts all
its votes on one diagonal, while insertions and deletions shift later hits to a nearby one, so
nearby diagonals are merged. The resulting span is then verified against the template's words.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import ngrams, text_hash, sanitize_text
from tallyhouse.llm.license_texts import TEMPLATES, LicenseTemplate
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.sources.scratch import materialize

# Matches digits, lowercase letters and all non-ASCII characters. Lowercase A-Z before applying it.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DOC_KEY = ["doc_id", "text_hash"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by position, for each row.

    Each match has ``first_word`` and ``last_word`` (zero-based), the ``template`` index, its
    ``label`` and a ``similarity``: 1 minus the normalized word-level edit distance, where words not
    covered by a hit count as mismatches. Diagonals up to ``max_drift`` apart are merged. Every
    occurrence of a license name is a match. Among overlapping notices only the most similar is
    kept, with ties broken by template order.

    Null or empty text has no words or matches, and duplicate rows each get a result. Each text is
    read once, in full. Only hits are shuffled, keyed by document, so common passages cause no skew.
    Other columns are ignored, and empty input returns an empty result.
    """
    ngram_index, templates_df, ngram_sizes = _build_ngram_index(
        docs.sparkSession, templates, k
    )
    probes = materialize(_probe_ngram_index(docs, ngram_index, ngram_sizes))
    hits = (
        probes.select(*_DOC_KEY, "place", "gram", F.inline("uses"))
        .distinct()
        .repartition(*_DOC_KEY)
    )
    spans = _verify_candidates(
        _merge_diagonals(_find_candidate_diagonals(hits, templates_df), max_drift).join(
            templates_df, "template"
        )
    )
    match = F.struct("first_word", "last_word", "template", "label", "similarity")
    matches = (
        _select_best_notices(spans)
        .groupBy(_DOC_KEY)
        .agg(F.collect_list(match).alias("matches"))
    )
    word_counts = probes.filter("is_first").select(*_DOC_KEY, "n_words")
    return lookup_join(word_counts, matches, _DOC_KEY, "left", null_safe=True).select(
        "doc_id",
        "n_words",
        F.coalesce(F.sort_array("matches"), F.array()).alias("matches"),
    )


def _build_ngram_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the inverted n-gram index, the template metadata and the distinct n-gram sizes.

    N-grams have ``k`` words; a shorter template is indexed as a single n-gram.
    """
    postings, template_rows = defaultdict(list), []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.translate(_TO_LOWER))
        if not words:
            raise ValueError(f"a template of {template.label} has no words")
        n_grams = max(1, len(words) - k + 1)
        for pos in range(n_grams):
            postings[" ".join(words[pos : pos + k])].append(
                {"template": template_id, "origin": pos}
            )
        template_rows.append(
            {
                "template": template_id,
                "label": template.label,
                "min_similarity": float(template.min_similarity),
                "n_grams": n_grams,
                "words": words,
                # Encode each distinct word as one character to get a word-level edit distance.
                "letters": "".join(chr(0x100 + words.index(word)) for word in words),
            }
        )
    index_table = pa.table(
        {
            "gram": [gram.split(" ") for gram in postings],
            "uses": list(postings.values()),
        }
    )
    ngram_index = spark.createDataFrame(index_table).select(
        F.xxhash64(F.size("gram"), "gram").alias("hash"), "uses"
    )
    return (
        broadcast_if_small(ngram_index, len(postings)),
        broadcast_if_small(
            spark.createDataFrame(pa.Table.from_pylist(template_rows)), len(postings)
        ),
        sorted({gram.count(" ") + 1 for gram in postings}),
    )


def _probe_ngram_index(
    docs: DataFrame, ngram_index: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return the n-grams found in the index, plus each row's first n-gram even if unmatched."""
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")
    tokenized = docs.select("doc_id", text_hash(), words)
    doc_ngrams = tokenized.withColumn("n_words", F.size("words").cast("long")).select(
        *_DOC_KEY,
        "n_words",
        F.posexplode_outer(ngrams(tokenized.words, ngram_sizes[-1])).alias(
            "place", "run"
        ),
    )
    word_cols = [F.col(f"run.word_{n}") for n in range(ngram_sizes[-1])]
    size = F.col("size")
    ngram_hash = F.coalesce(
        *(F.when(size == n, F.xxhash64(size, *word_cols[:n])) for n in ngram_sizes)
    )
    is_first = (F.coalesce("place", F.lit(0)) == 0) & (size == ngram_sizes[0])
    return (
        doc_ngrams.withColumn("size", F.explode(F.lit(ngram_sizes)))
        .withColumns({"hash": ngram_hash, "is_first": is_first})
        .join(ngram_index, "hash", "left")
        .filter(F.col("is_first") | F.col("uses").isNotNull())
        .withColumn("gram", F.slice(F.array(*word_cols), 1, size))
        .select(*_DOC_KEY, "n_words", "is_first", "place", "gram", "uses")
    )


def _find_candidate_diagonals(hits: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the diagonals that meet the vote threshold, with their matched words in ``seen``."""
    matched_words = F.expr(
        "transform(gram, (word, n) -> named_struct('place', place + n, 'word', word))"
    )
    min_votes = F.when(_is_name_template(), F.col("n_grams")).otherwise(
        F.least("n_grams", F.lit(2))
    )
    return (
        hits.withColumn("diagonal", F.col("place") - F.col("origin"))
        .groupBy(*_DOC_KEY, "template", "diagonal")
        .agg(
            F.count("*").alias("votes"),
            F.flatten(F.collect_list(matched_words)).alias("seen"),
        )
        .join(templates_df, "template")
        .filter(F.col("votes") >= min_votes)
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge diagonals up to ``max_drift`` apart into bands.

    License names are never merged, so ``cc by cc by`` remains two matches.
    """
    window = Window.partitionBy(*_DOC_KEY, "template").orderBy("diagonal")
    is_near = F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    return (
        diagonals.withColumn(
            "opens", F.when(is_near & ~_is_name_template(), 0).otherwise(1)
        )
        .withColumn("band", F.sum("opens").over(window))
        .groupBy(*_DOC_KEY, "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("seen"))).alias("seen"))
    )


def _verify_candidates(bands: DataFrame) -> DataFrame:
    """Filter by word-level edit distance to rule out hash collisions and out-of-order hits."""

    def encode_word(matched_word: Column, index: Column) -> Column:
        step = F.coalesce(
            matched_word["place"] - F.get("seen", index - 1)["place"], F.lit(1)
        )
        template_pos = F.array_position("words", matched_word["word"])
        symbol = F.when(
            template_pos > 0, F.substr("letters", template_pos, F.lit(1))
        ).otherwise("?")
        return F.lpad(symbol, step, F.lit("?"))

    max_length = F.greatest(F.length("spelled"), F.length("letters"))
    return (
        bands.withColumn("spelled", F.array_join(F.transform("seen", encode_word), ""))
        .withColumns(
            {
                "first_word": F.element_at("seen", 1)["place"].cast("long"),
                "last_word": F.element_at("seen", -1)["place"].cast("long"),
                "similarity": 1 - F.levenshtein("spelled", "letters") / max_length,
            }
        )
        .filter(F.col("similarity") >= F.col("min_similarity"))
    )


def _select_best_notices(spans: DataFrame) -> DataFrame:
    """Keep all name matches and the most similar notice in each overlapping group.

    Related licenses have nearly identical notices, but a passage belongs to only one of them.
    """
    spans = spans.withColumn("is_name", _is_name_template())
    position_window = Window.partitionBy(*_DOC_KEY, "is_name").orderBy(
        "first_word", "template"
    )
    prev_max_end = F.max("last_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passage_window = Window.partitionBy(*_DOC_KEY, "is_name", "passage")
    return (
        spans.withColumn(
            "opens", F.when(F.col("first_word") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("passage", F.sum("opens").over(position_window))
        .withColumn(
            "rank",
            F.rank().over(passage_window.orderBy(F.desc("similarity"), "template")),
        )
        .filter(F.col("is_name") | (F.col("rank") == 1))
    )


def _is_name_template() -> Column:
    return F.col("min_similarity") >= 1
