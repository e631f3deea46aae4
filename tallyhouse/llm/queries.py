"""Queries that apply the operators to the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import corpus, presets
from tallyhouse.llm.license_texts import FAMILY_NAMES, TEMPLATES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import pack
from tallyhouse.llm.search import quantize, top_inner_products
from tallyhouse.llm.secret_scan import scan_secrets
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.token_counts import UnigramVocabulary, count_tokens
from tallyhouse.llm.toxicity import grade_toxicity


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation with a 32,000-token vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        corpus.resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(corpus.documents(spark, data_dir), vocabulary.scored_by_rank())


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and token id checksum of every document piece."""
    pieces = presets.build_token_pieces(corpus.documents(spark, data_dir))
    return pack(pieces.drop("ids"), presets.SEQUENCE_TOKENS)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 other embeddings by integer inner product."""
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors = corpus.embeddings(spark, data_dir).select("vec_id", vector)
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    return presets.plan_source_mix(corpus.documents(spark, data_dir)).account()


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    model = presets.train_severity_model(spark, data_dir)
    return grade_toxicity(corpus.documents(spark, data_dir), model)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs = corpus.documents(spark, data_dir)
    return near_duplicate_groups(docs, presets.SHINGLE_WORDS, presets.MAX_BIT_DISTANCE)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and highest similarity.

    The ``base`` matches are those of bare license family names.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    family_ids = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_ids)
    )
    return (
        scan_licenses(corpus.documents(spark, data_dir), TEMPLATES)
        .withColumn("base", family_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        )
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    scanned = scan_secrets(
        corpus.documents(spark, data_dir), presets.train_default_secret_forest(spark)
    )
    n_secrets = F.size("secrets").cast("long").alias("n_secrets")
    return scanned.select(
        "doc_id", "n_candidates", n_secrets, "secrets", "redacted_text"
    )
