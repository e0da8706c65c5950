"""Shapley values of a linear model's scores, assuming independent features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, when

from cabinwise.functions.probability import argmax
from cabinwise.learning.bundles import Bundle
from cabinwise.workspace import materialize_as_parquet

# Values of smaller magnitude are rounding noise and are reported as 0.
ZERO_TOLERANCE = 1e-9


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def shapley_values(trips: DataFrame, bundle: Bundle, key: str) -> DataFrame:
    """Decompose each trip's `class_score` into a `base_value` and a `shap_<feature>` per feature.

    Explains the score of the `predicted_class`, using all trips as the background dataset. A
    feature's Shapley value is its weight times its deviation from the background mean.
    `top_feature` is the feature with the largest absolute Shapley value.
    """
    scored = materialize_as_parquet(
        bundle.with_probabilities(trips).select(
            key, "scores", argmax("scores").alias("label"), *bundle.z_columns()
        )
    )
    means = (
        scored.agg(*(avg(f"z_{name}") for name in bundle.features)).fillna(0.0).first()
    )
    label = col("label")
    terms = list(zip(bundle.row.features, means))
    base_values = [
        intercept + sum(entry.weights[class_idx] * mean for entry, mean in terms)
        for class_idx, intercept in enumerate(bundle.row.intercepts)
    ]
    shap_cols = {
        f"shap_{entry.feature}": _zero_if_negligible(
            lit(entry.weights)[label] * (col(f"z_{entry.feature}") - mean)
        )
        for entry, mean in terms
    }
    explained = scored.withColumns(shap_cols).withColumn(
        "sizes", array(*map(F.abs, shap_cols))
    )
    return explained.select(
        key,
        lit(bundle.classes)[label].alias("predicted_class"),
        _zero_if_negligible(col("scores")[label]).alias("class_score"),
        _zero_if_negligible(lit(base_values)[label]).alias("base_value"),
        lit(bundle.features)[argmax("sizes")].alias("top_feature"),
        *shap_cols,
    )
