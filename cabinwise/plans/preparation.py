"""Preprocessing jobs: label encoding, scaling, train/test split, CV folds and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinwise.domain import TARGET
from cabinwise.learning.dataset import SplitTrips, materialize_modeling_table
from cabinwise.learning.features import FeatureSpace, label_codes
from cabinwise.operators import profiling, sampling
from cabinwise.operators.trips import build_trip_facts
from cabinwise.sources.tables import create_literal_table, read_bookings, write_table
from cabinwise.workspace import checkpoint, resolve_output_dir


def _load_usable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trip_facts(**read_bookings(spark, data_dir)).filter("usable")


def _fit_and_save_feature_space(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, FeatureSpace]:
    usable_trips = materialize_modeling_table(spark, data_dir).filter("usable")
    feature_space = FeatureSpace.fit(usable_trips)
    feature_space.save(resolve_output_dir(spark, out_dir))
    return usable_trips, feature_space


def category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build label encodings for the target and categorical features. Writes `label_codes`."""
    codes = label_codes(_load_usable_trips(spark, data_dir))
    return write_table(codes, resolve_output_dir(spark, out_dir), "label_codes")


def scaler_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each feature's mean, scale and scaled range.

    Saves the label encodings and scaler statistics for scoring.
    """
    _, feature_space = _fit_and_save_feature_space(spark, data_dir, out_dir)
    return feature_space.scaling_table()


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each usable trip's label and standardized features.

    Saves the label encodings and scaler statistics.
    """
    usable_trips, feature_space = _fit_and_save_feature_space(spark, data_dir, out_dir)
    matrix = feature_space.with_features(usable_trips)
    return matrix.select(
        "travel_code", TARGET, feature_space.label(), *feature_space.z_columns()
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each scaled feature.

    Scaling equalizes the means and standard deviations; the quartiles show any remaining skew.
    """
    usable_trips = materialize_modeling_table(spark, data_dir).filter("usable")
    feature_space = FeatureSpace.fit(usable_trips)
    matrix = (
        feature_space.with_features(usable_trips)
        .select(feature_space.z_columns())
        .toDF(*feature_space.features)
    )
    summary = profiling.numeric_summary({"features": matrix})
    return summary.drop("table_name").withColumnRenamed("column_name", "feature")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable trips, holding out exactly 20% of each class for testing."""
    trips = checkpoint(
        _load_usable_trips(spark, data_dir).select("travel_code", TARGET)
    )
    return sampling.with_held_out(
        trips, TARGET, "travel_code", sampling.class_sizes(trips, TARGET)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the usable trips to five folds, stratified by class."""
    trips = checkpoint(
        _load_usable_trips(spark, data_dir).select("travel_code", TARGET)
    )
    return sampling.with_folds(
        trips, TARGET, "travel_code", sampling.class_sizes(trips, TARGET)
    )


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's train and test counts and the number of rows oversampling must add."""
    class_sizes = sampling.class_sizes(_load_usable_trips(spark, data_dir), TARGET)
    train_sizes = {
        name: size - sampling.held_out_count(size) for name, size in class_sizes.items()
    }
    majority_size = max(train_sizes.values(), default=1)
    imbalance_ratio = majority_size / min(train_sizes.values(), default=1)
    return create_literal_table(
        spark,
        [
            (
                name,
                class_sizes[name],
                n_train,
                class_sizes[name] - n_train,
                majority_size - n_train,
                imbalance_ratio,
            )
            for name, n_train in train_sizes.items()
        ],
        """flight_type string, n_trips bigint, n_train bigint, n_test bigint, n_to_add bigint,
        imbalance_ratio double""",
    )


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training trips plus synthetic SMOTE samples that balance the classes."""
    split = SplitTrips.of(materialize_modeling_table(spark, data_dir))
    return split.oversampled().select(
        split.space.class_name(col("label")).alias(TARGET),
        "synthetic",
        "base_code",
        "neighbor_code",
        "gap",
        *split.space.z_columns(),
    )
