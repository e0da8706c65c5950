"""Label encoding and standardization of trip features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from cabinwise.domain import FEATURES, TARGET, TEXT_FEATURES
from cabinwise.operators.joins import broadcast_if_small
from cabinwise.operators.ordering import with_row_number
from cabinwise.sources import files
from cabinwise.sources.tables import create_literal_table, table_path, write_table

# Placeholder label for null text values.
MISSING_LABEL = "nan"

LABEL_CODES_SCHEMA = "feature string, label string, label_code int, n_trips bigint"
SCALING_SCHEMA = """
    feature string, feature_position int, n_trips bigint, mean_value double, scale_value double,
    z_min double, z_max double"""


def label_codes(trips: DataFrame) -> DataFrame:
    """Assign zero-based label codes for the target and each text feature, in code point order.

    Raw text has unbounded cardinality, so the codes are kept in a DataFrame rather than a list.
    """
    counts_df = (
        trips.unpivot([], [TARGET, *TEXT_FEATURES], "feature", "label")
        .fillna(MISSING_LABEL, ["label"])
        .groupBy("feature", "label")
        .agg(count("*").alias("n_trips"))
    )
    ranked_df = with_row_number(counts_df, ["feature"], ["label"], "place")
    code = (col("place") - 1).cast("int").alias("label_code")
    return ranked_df.select("feature", "label", code, "n_trips")


def build_code_tables(codes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return all codes and a lookup table per text feature, with broadcast hints where small.

    A low-cardinality feature has skewed join keys. Sizing each lookup separately avoids shuffling
    on those keys just because another feature's lookup is large.
    """
    hinted_df = broadcast_if_small(codes)
    lookups = {name: hinted_df.filter(col("feature") == name) for name in TEXT_FEATURES}
    if hinted_df is codes:
        lookups = {
            name: broadcast_if_small(lookup_df) for name, lookup_df in lookups.items()
        }
    return hinted_df, lookups


def encode_text(trips: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Label-encode text features using lookups from `build_code_tables`; unseen labels map to 0.

    Adds `n_unseen`, the number of unseen labels per trip.
    """
    trips = trips.fillna(MISSING_LABEL, list(TEXT_FEATURES))
    for name, codes in lookups.items():
        lookup_df = codes.select(
            col("label").alias(name), col("label_code").alias(f"_{name}")
        )
        trips = trips.join(lookup_df, name, "left").drop(name)
    encoded_df = trips.withColumnsRenamed({f"_{name}": name for name in TEXT_FEATURES})
    n_unseen = sum(isnull(name).cast("int") for name in TEXT_FEATURES)
    return encoded_df.withColumn("n_unseen", n_unseen).fillna(0, list(TEXT_FEATURES))


def _fit_scaling(encoded_df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Compute scaling statistics per feature. Constant features are centred but not scaled."""
    min_value = F.min("value")
    max_value = F.max("value")
    mean = when(min_value < max_value, avg("value")).otherwise(min_value)
    scale = when(min_value < max_value, stddev_pop("value")).otherwise(1.0)
    values = array(*(col(name).cast("double") for name in features))
    return (
        encoded_df.select(posexplode(values).alias("at", "value"))
        .groupBy("at")
        .agg(
            get(lit(list(features)), "at").alias("feature"),
            (col("at") + 1).alias("feature_position"),
            count("*").alias("n_trips"),
            mean.alias("mean_value"),
            scale.alias("scale_value"),
            ((min_value - mean) / scale).alias("z_min"),
            ((max_value - mean) / scale).alias("z_max"),
        )
        .drop("at")
        .collect()
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted label encoding and scaling, which must be identical in training and scoring."""

    features: Sequence[str]
    class_sizes: dict[str, int]
    scaling: dict[str, dict]
    codes: DataFrame
    text_codes: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, trips: DataFrame, features: Sequence[str] = FEATURES
    ) -> "FeatureSpace":
        codes, text_codes = build_code_tables(label_codes(trips))
        class_sizes = (
            codes.filter(col("feature") == TARGET).select("label", "n_trips").collect()
        )
        scaling_rows = _fit_scaling(encode_text(trips, text_codes), features)
        scaling = {row.feature: row.asDict() for row in scaling_rows}
        return cls(features, dict(class_sizes), scaling, codes, text_codes)

    @property
    def classes(self) -> list[str]:
        """Sorted class names; a trip's `label` is an index into this list."""
        return sorted(self.class_sizes)

    def label(self) -> Column:
        classes = lit(self.classes).cast("array<string>")
        return (array_position(classes, col(TARGET)) - 1).cast("int").alias("label")

    def class_name(self, label: Column | str) -> Column:
        return get(lit(self.classes).cast("array<string>"), label)

    def with_features(self, trips: DataFrame) -> DataFrame:
        """Add a `features` array column of standardized inputs."""

        def standardize(name: str) -> Column:
            stats = self.scaling.get(name, {"mean_value": 0.0, "scale_value": 1.0})
            return (col(name) - stats["mean_value"]) / stats["scale_value"]

        features = array(*map(standardize, self.features))
        return encode_text(trips, self.text_codes).withColumn("features", features)

    def z_columns(self) -> list[Column]:
        """Return the elements of `features` as columns named `z_<feature>`."""
        return [
            col("features")[i].alias(f"z_{name}")
            for i, name in enumerate(self.features)
        ]

    def scaling_table(self) -> DataFrame:
        rows = (list(stats.values()) for stats in self.scaling.values())
        return create_literal_table(self.codes.sparkSession, rows, SCALING_SCHEMA)

    def save(self, folder: str) -> None:
        write_table(self.codes, folder, "label_codes")
        metadata = {
            name: getattr(self, name) for name in ("features", "class_sizes", "scaling")
        }
        files.write_json(self.codes.sparkSession, f"{folder}/features.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSpace":
        saved_df = spark.read.schema(LABEL_CODES_SCHEMA).parquet(
            table_path(folder, "label_codes")
        )
        codes, text_codes = build_code_tables(saved_df)
        metadata = files.read_json(spark, f"{folder}/features.json")
        return cls(**metadata, codes=codes, text_codes=text_codes)
