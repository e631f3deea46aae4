"""Probability estimation for binary outcomes."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merge import deduplicate_with_counts
from tallyhouse.sources.scratch import materialize_and_aggregate

_HASHED_CATEGORIES = 4096


def predict_probability(
    train_df: DataFrame,
    predict_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and score ``predict_df``.

    Adds a ``chance`` column with the probability that ``label_col`` is true. ``numeric_cols`` must
    be non-null. ``categorical_cols`` are hashed, so the model size is fixed and null or unseen
    values need no special handling. If the training set is empty or has only one class, every row
    gets the smoothed positive rate.

    Duplicate examples are collapsed into one weighted row, so with low-cardinality ``numeric_cols``
    the cost of the training iterations is independent of the input size.
    """
    label = F.col(label_col).cast("double").alias("label")
    weight = F.col("n_copies")
    train_df, counts = materialize_and_aggregate(
        deduplicate_with_counts(
            train_df.select(label, *numeric_cols, *categorical_cols)
        ),
        F.array(F.sum(weight), F.sum(weight * F.col("label"))),
    )
    n_examples, n_positive = (count or 0 for count in counts)
    if n_positive in (0, n_examples):
        return predict_df.withColumn(
            "chance", F.lit((n_positive + 1) / (n_examples + 2))
        )

    def assemble_features(df: DataFrame) -> DataFrame:
        input_cols = list(numeric_cols)
        if categorical_cols:
            hasher = FeatureHasher(
                inputCols=list(categorical_cols),
                outputCol="hashed",
                numFeatures=_HASHED_CATEGORIES,
            )
            df = hasher.transform(df)
            input_cols = [*input_cols, "hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)

    # Scale regularization by 1/n so it stabilizes small training sets and barely affects large ones.
    regression = LogisticRegression(
        regParam=10 / n_examples, weightCol="n_copies", tol=1e-4
    )
    scored = regression.fit(assemble_features(train_df)).transform(
        assemble_features(predict_df)
    )
    return scored.select(
        *predict_df.columns, vector_to_array(F.col("probability"))[1].alias("chance")
    )
