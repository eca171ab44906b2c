"""Logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.sql import typed_literal
from rowhouse.storage.workspace import materialize, scratch_folder

_MODEL_PARAMS = {"regParam": 0.01, "tol": 1e-4, "maxIter": 50}


def fit_predict_probability(
    train_df: DataFrame, test_df: DataFrame, label: str
) -> DataFrame:
    """Fit a model of the boolean ``label`` on ``features`` and add ``probability`` to ``test_df``.

    Unless the training data has both classes, every row gets the Laplace-smoothed positive rate.
    """
    with scratch_folder(train_df.sparkSession) as scratch:
        # Truncate the lineage, or every iteration would serialize it along with each feature name.
        labelled = train_df.selectExpr("features", f"double({label}) AS label")
        examples = materialize(labelled.withMetadata("features", {}), scratch)
        n_total, n_positive = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if n_positive in (0, n_total):
            return test_df.withColumn(
                "probability", F.lit((n_positive + 1) / (n_total + 2))
            )
        model = LogisticRegression(**_MODEL_PARAMS).fit(examples)

    # Send only the weights to the tasks. The model references its training summary and through it
    # the session, which cannot be serialized once any metric has been observed in it.
    weights = typed_literal(model.coefficients.toArray().tolist(), "array<double>")
    terms = f"transform(vector.values, (x, i) -> x * {weights}[coalesce(vector.indices[i], i)])"
    margin = (
        f"aggregate({terms}, {model.intercept!r}D, (so_far, term) -> so_far + term)"
    )
    return test_df.withColumn("vector", F.unwrap_udt("features")).selectExpr(
        "* EXCEPT (vector)", f"1 / (1 + exp(-{margin})) AS probability"
    )
