"""Binary classifier shared by churn and outage scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tallyloom.functions.linear import dot


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a logistic regression for the boolean `label_col` on `train_df`, and add its `score` to `scoring_df`.

    Features must be finite. If the training data does not contain both classes, no model is fitted and every row gets
    the Laplace-smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "score", lit((num_positives + 1) / (num_examples + 2))
        )
    feature_values = [col(name).cast("double") for name in feature_cols]
    train_vectors = train_df.select(
        array_to_vector(array(*feature_values)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(train_vectors)
    log_odds = model.intercept + dot(
        lit(model.coefficients.toArray().tolist()), feature_values
    )
    return scoring_df.withColumn("score", 1 / (1 + exp(-log_odds)))
