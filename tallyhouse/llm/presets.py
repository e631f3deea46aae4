"""Default models and parameters for corpus preparation, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.mixing import MixPlan, assign_cyclic_weights, measure, plan_mix
from tallyhouse.llm.pieces import tokenize_into_pieces
from tallyhouse.llm.secret_scan import SecretForest, train_secret_forest
from tallyhouse.llm.starter_findings import generate_synthetic_findings
from tallyhouse.llm.toxicity import SeverityModel, fit_severity_model

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train on the corpus's labelled documents, inferring the number of grades from the labels."""
    labels = corpus.labels(spark, data_dir).select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_severity_model(corpus.documents(spark, data_dir), labels)


def train_default_secret_forest(spark: SparkSession) -> SecretForest:
    return train_secret_forest(generate_synthetic_findings(spark))


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the same word count as ``docs``, weighting sources 1, 2, 3 round-robin."""
    sizes = measure(docs)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, [1, 2, 3]), budget_share=1.0, max_epochs=3
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit one sequence, adding the checksum ``ids_crc32``."""
    tokenizer_path = corpus.resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
