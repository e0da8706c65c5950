"""Classification metrics for any number of models at once.

Predictions are first aggregated into confusion counts, from which all metrics are derived.
Precision, recall and F1 are 0 when their denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from cabinwise.operators.joins import fill_missing_groups
from cabinwise.operators.ordering import SortedSlices

CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
OVERALL_SCORES = ("accuracy", *CLASS_SCORES)

# Published scores and probabilities are rounded to this many decimals.
REPORTED_DECIMALS = 4


def compute_confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the samples for each (`actual_class`, `predicted_class`) pair per group."""
    pairs = predictions.groupBy(*keys, "actual_class", "predicted_class")
    return pairs.agg(count("*").alias("n_samples"))


def compute_class_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support for each actual or predicted class per group."""
    is_actual = col("class_name") == col("actual_class")
    is_predicted = col("class_name") == col("predicted_class")

    def count_samples(condition: Column) -> Column:
        return F.sum(when(condition, col("n_samples")).otherwise(0))

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    true_positives, support, n_predicted = map(
        count_samples, (is_actual & is_predicted, is_actual, is_predicted)
    )
    class_names = array_distinct(array("actual_class", "predicted_class"))
    return (
        counts.withColumn("class_name", explode(class_names))
        .groupBy(*keys, "class_name")
        .agg(
            divide_or_zero(true_positives, n_predicted).alias("precision_score"),
            divide_or_zero(true_positives, support).alias("recall_score"),
            divide_or_zero(2 * true_positives, support + n_predicted).alias("f1_score"),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )


def compute_weighted_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per group."""

    def average_by_support(score: str) -> Column:
        return try_divide(F.sum(col(score) * col("support")), F.sum("support")).alias(
            score
        )

    accuracy = try_divide(F.sum("hits"), F.sum("support"))
    return (
        compute_class_scores(counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum("support").alias("n_samples"),
            accuracy.alias("accuracy"),
            average_by_support("precision_score"),
            accuracy.alias("recall_score"),
            average_by_support("f1_score"),
        )
    )


def build_classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return per-class scores along with their macro and weighted averages."""

    def to_report_rows(
        scores: DataFrame, row_kind: str, class_name: Column
    ) -> DataFrame:
        labels = [lit(row_kind).alias("row_kind"), class_name.alias("class_name")]
        return scores.select(*keys, *labels, *CLASS_SCORES, "support")

    class_scores = compute_class_scores(counts, keys)
    macro_avg = class_scores.groupBy(*keys).agg(
        *(avg(score).alias(score) for score in CLASS_SCORES),
        F.sum("support").alias("support")
    )
    weighted_avg = compute_weighted_scores(counts, keys).withColumnRenamed(
        "n_samples", "support"
    )
    return (
        to_report_rows(class_scores, "class", col("class_name"))
        .unionByName(to_report_rows(macro_avg, "macro", lit("all")))
        .unionByName(to_report_rows(weighted_avg, "weighted", lit("all")))
    )


def build_confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a dense confusion matrix per group, filling missing class pairs with 0.

    Pairs are generated by indexing the classes, exploding each class over all indices and joining
    on the index to look up the predicted class.
    """
    class_name = explode(array("actual_class", "predicted_class")).alias("class_name")
    classes = SortedSlices.of(
        counts.select(*keys, class_name).distinct(), keys, ["class_name"]
    )
    indexed = classes.running_totals({"place": lit(1)})
    all_indices = explode(sequence(lit(1), "total_place"))
    matrix_rows = indexed.select(*keys, "class_name", all_indices).toDF(
        *keys, "actual_class", "place"
    )
    class_lookup = indexed.select(*keys, "class_name", "running_place")
    class_pairs = matrix_rows.join(
        class_lookup.toDF(*keys, "predicted_class", "place"), [*keys, "place"]
    )
    return fill_missing_groups(class_pairs.drop("place"), counts, ["n_samples"])
