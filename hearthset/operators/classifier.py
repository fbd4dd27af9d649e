"""Binary classifiers over a ``tokens`` column, with a deterministic hash-based holdout split."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs

# Feature hashing keeps the model size fixed regardless of vocabulary size.
N_FEATURES = 2**15
MAX_ITERATIONS = 15
REGULARISATION = 0.001
SCORE_BINS = 10_000


def is_holdout(key: str) -> str:
    """Return a SQL predicate matching the 25% of keys that are held out from training."""
    return f"left(md5({key}), 1) < '4'"


def train(examples: DataFrame, label_col: str) -> LogisticRegressionModel:
    """Fit a logistic regression for a boolean column, excluding holdout rows and null labels.

    Duplicate examples are merged into one weighted row, which makes each solver iteration cheaper. One
    example with no tokens is added per class, so that a model can still be fitted when there are no labels.
    """
    labelled_df = examples.filter(f"NOT is_holdout AND {label_col} IS NOT NULL")
    pseudo_examples = examples.sparkSession.sql(
        "SELECT CAST(array() AS array<string>), explode(array(0D, 1D))"
    )
    train_df = (
        labelled_df.selectExpr("tokens", f"double({label_col}) AS label")
        .union(pseudo_examples)
        .groupBy("tokens", "label")
        .count()
    )
    estimator = LogisticRegression(
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        regParam=REGULARISATION,
        standardization=False,
    )
    return estimator.fit(_with_features(train_df, N_FEATURES))


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    predictions = model.transform(_with_features(df, model.numFeatures))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_holdout(scored_df: DataFrame, score_cols: Mapping[str, str]) -> DataFrame:
    """Compute class counts, ROC AUC and Brier score on the holdout set.

    ``score_cols`` maps label columns to probability columns. Scores are aggregated into fixed bins, which
    bounds the size of the ranking window used for ROC AUC.
    """
    stack_args = ", ".join(
        f"'{label_col}', {label_col}, {score_col}"
        for label_col, score_col in score_cols.items()
    )
    bins = (
        scored_df.filter("is_holdout")
        .selectExpr(f"stack({len(score_cols)}, {stack_args}) AS (label, truth, score)")
        .filter("truth IS NOT NULL")
        .groupBy("label", *exprs(f"floor(score * {SCORE_BINS}) AS bin"))
        .agg(
            *exprs(
                "count_if(truth) AS n_yes",
                "count_if(NOT truth) AS n_no",
                "sum(pow(score - int(truth), 2)) AS squared_error",
            )
        )
    )
    negatives_below_expr = (
        "sum(n_no) OVER (PARTITION BY label ORDER BY bin) - n_no / 2 AS n_outranked"
    )
    metrics = exprs(
        "sum(n_yes) AS n_positive",
        "sum(n_no) AS n_negative",
        "try_divide(sum(n_yes * n_outranked), double(sum(n_yes)) * sum(n_no)) AS roc_area",
        "sum(squared_error) / sum(n_yes + n_no) AS brier_score",
    )
    return bins.selectExpr("*", negatives_below_expr).groupBy("label").agg(*metrics)


def _with_features(df: DataFrame, n_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    ).transform(df)
