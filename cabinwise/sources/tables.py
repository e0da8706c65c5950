"""Schemas and readers for input tables, and writers for output tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinwise.sources import files
from cabinwise.workspace import map_concurrently

SCHEMAS = {
    "users": "user_code bigint, company string, user_name string, gender string, age int",
    "flights": """
        line_no bigint, travel_code bigint, user_code bigint, origin string, destination string,
        flight_type string, price double, flight_hours double, distance double, agency string,
        flight_date string""",
    "hotels": """
        travel_code bigint, user_code bigint, hotel_name string, place string, nights int,
        price double, total double, checkin_date string""",
    "export_lines": """
        line_id bigint, dataset string, file_name string, file_line int, line_text string""",
    "trip_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "batch_requests": """
        batch_id bigint, received_at timestamp_ntz,
        trips array<struct<
            price double, distance double, flight_hours double, age int, hotel_days int,
            hotel_total double, hotel_booked int, travel_month int, agency string, gender string,
            company string, origin string, destination string>>""",
    "model_bundles": """
        bundle_id bigint, saved_at timestamp_ntz, model_name string, classes array<string>,
        intercepts array<double>,
        features array<struct<
            feature string, labels array<string>, mean double, scale double,
            weights array<double>>>""",
    "run_files": "file_name string, file_text string",
    "tracking_entries": """
        entry_id bigint, run_id bigint, entry_kind string, entry_key string, text_value string,
        metric_value double, logged_at timestamp_ntz""",
    "holdout_predictions": """
        sample_id bigint, run_label string, model_name string, actual_class string,
        predicted_class string""",
}
BOOKING_TABLES = ("users", "flights", "hotels")

# Limit the micro-batch size when processing a backlog, so that a failure loses little work.
STREAMED_BYTES_PER_CORE = 256 << 20

COMMIT_MARKER = "_COMMITTED"

# Preserve whitespace, quotes and line breaks in a CSV round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_bookings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the users, flights and hotels tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in BOOKING_TABLES}


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    if not files.is_directory(spark, path):
        # The file stream source accepts a directory or glob pattern, but not a plain file path.
        path = table_path(data_dir, f"{{{name}}}")
    bytes_per_batch = STREAMED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema_ddl)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    path = table_path(output_dir, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    written_tables = map_concurrently(
        spark, lambda name: write_table(tables[name], output_dir, name), tables
    )
    return dict(zip(tables, written_tables))


def is_committed(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{COMMIT_MARKER}")


def write_once(rows: DataFrame, path: str) -> None:
    """Write a table and then its commit marker, skipping the write if it is already committed.

    Directory renames are not atomic on object stores, so a directory without the marker may be
    incomplete. Such a directory is moved to a hidden path and the table is rewritten.
    """
    spark = rows.sparkSession
    if is_committed(spark, path):
        return
    temp_path = files.make_temp_path(path)
    rows.write.parquet(temp_path)
    if files.exists(spark, path):
        files.publish(spark, path, files.make_temp_path(path, "uncommitted"))
    files.publish(spark, temp_path, path)
    files.write_bytes(spark, f"{path}/{COMMIT_MARKER}", b"")


def write_csv(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a new table as CSV with a header and read it back."""
    path = f"{output_dir}/{name}.csv"
    rows.write.options(**CSV_OPTIONS).csv(path)
    # The reader needs a custom null marker to distinguish quoted empty strings from nulls.
    return rows.sparkSession.read.options(**CSV_OPTIONS).csv(
        path, rows.schema, nullValue="\0"
    )
