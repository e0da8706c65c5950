"""Read and validate scoring requests: single trips as JSON and batches as typed arrays."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat_ws,
    get,
    isnotnull,
    lit,
    posexplode,
    rint,
    struct,
    timestamp_add,
    transform,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cabinwise.domain import TEXT_FEATURES
from cabinwise.functions.json import (
    evaluated_once,
    lenient_number_of,
    parse_object,
    text_of,
)
from cabinwise.functions.measures import is_finite
from cabinwise.sources.tables import SCHEMAS, read_table

# Trip request fields by type, optional fields (which default to 0), and allowed ranges.
AMOUNT_FIELDS = ("price", "distance", "flight_hours", "hotel_total")
INTEGER_FIELDS = ("age", "travel_month", "hotel_days", "hotel_booked")
NUMERIC_FIELDS = AMOUNT_FIELDS + INTEGER_FIELDS
TRIP_FIELDS = NUMERIC_FIELDS + TEXT_FEATURES
OPTIONAL_FIELDS = ("hotel_days", "hotel_total", "hotel_booked")
FIELD_RANGES = {"age": (18, 100), "travel_month": (1, 12)}

# Reported in `bad_fields` when the payload is not a JSON object.
MALFORMED_PAYLOAD_FIELD = "payload"


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read single-trip requests, deduplicating redeliveries by `request_id`."""
    return read_table(spark, data_dir, "trip_requests").dropDuplicates(["request_id"])


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read batch requests, deduplicating redeliveries by `batch_id`."""
    return read_table(spark, data_dir, "batch_requests").dropDuplicates(["batch_id"])


def _parse_field(name: str, sent: Column, numeric_values: Column) -> Column:
    """Parse a field of the raw trip `sent`, returning null if it has the wrong type.

    `numeric_values` is the array returned by `_parse_numeric_fields`.
    """
    if name in TEXT_FEATURES:
        return text_of(sent[name])
    number = get(numeric_values, NUMERIC_FIELDS.index(name))
    return (
        when(sent[name].isNull(), 0.0).otherwise(number)
        if name in OPTIONAL_FIELDS
        else number
    )


def _parse_numeric_fields(sent: Column) -> Column:
    return transform(array(*(sent[name] for name in NUMERIC_FIELDS)), lenient_number_of)


def _is_valid_value(name: str, value: Column) -> Column:
    is_valid = value.isNotNull()
    if name not in TEXT_FEATURES:
        is_valid &= is_finite(value)
    if name in INTEGER_FIELDS:
        is_valid &= value == rint(value)
    if name in FIELD_RANGES:
        is_valid &= value.between(*FIELD_RANGES[name])
    return is_valid


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each payload into trip fields and add the `bad_fields` and `accepted` columns."""
    invalid_field_exprs = [
        when(~_is_valid_value(name, col(name)), name) for name in sorted(TRIP_FIELDS)
    ]
    bad_fields = when(col("_body").isNull(), MALFORMED_PAYLOAD_FIELD).otherwise(
        concat_ws(",", *invalid_field_exprs)
    )
    body = col("_body")
    numeric_values = col("_numbers")
    return (
        requests_df.withColumn(
            "_body", parse_object("payload", dict.fromkeys(TRIP_FIELDS, "variant"))
        )
        .withColumn("_numbers", _parse_numeric_fields(body))
        .withColumns(
            {name: _parse_field(name, body, numeric_values) for name in TRIP_FIELDS}
        )
        .withColumn("bad_fields", bad_fields)
        .withColumn("accepted", col("bad_fields") == "")
        .drop("_body", "_numbers")
    )


def accepted_requests(checked: DataFrame) -> DataFrame:
    """Return the accepted requests as typed rows."""
    accepted_df = checked.filter("accepted").select(
        "request_id", "received_at", *TRIP_FIELDS
    )
    return accepted_df.withColumns(
        {name: col(name).try_cast("bigint") for name in INTEGER_FIELDS}
    )


def rejected_requests(checked: DataFrame) -> DataFrame:
    rejected_df = checked.filter(~col("accepted"))
    return rejected_df.select("request_id", "received_at", "payload", "bad_fields")


def _parse_batch_trip(sent: Column) -> Column:
    """Parse a JSON trip to the batch schema. Invalid trips become null and so fail validation."""
    trip_schema = StructType.fromDDL(SCHEMAS["batch_requests"])[
        "trips"
    ].dataType.elementType

    def build_trip_struct(numeric_values: Column) -> Column:
        values = {
            name: _parse_field(name, sent, numeric_values) for name in trip_schema.names
        }
        typed_columns = [
            values[field.name].try_cast(field.dataType).alias(field.name)
            for field in trip_schema
        ]
        checks = [
            *map(_is_valid_value, values, values.values()),
            *map(isnotnull, typed_columns),
        ]
        return when(reduce(and_, checks), struct(*typed_columns))

    return evaluated_once(_parse_numeric_fields(sent), build_trip_struct)


def read_request_files(spark: SparkSession, requests_dir: str) -> dict[str, DataFrame]:
    """Read a directory's `*.json` files as the `trip_requests` and `batch_requests` tables.

    Each file holds one request: a batch if it has a `trips` array, otherwise a single trip. The ID
    is the hash of `file_name`, and `received_at` is the file's modification time.
    """
    raw_trip_ddl = ", ".join(f"{name} variant" for name in TRIP_FIELDS)
    modified_at_micros = unix_micros("_metadata.file_modification_time")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    raw_df = spark.read.text(
        requests_dir, wholetext=True, pathGlobFilter="*.json"
    ).select(
        xxhash64("_metadata.file_name").alias("id"),
        timestamp_add("microsecond", modified_at_micros, epoch).alias("received_at"),
        "_metadata.file_name",
        col("value").alias("payload"),
        parse_object("value", {"trips": f"array<struct<{raw_trip_ddl}>>"})[
            "trips"
        ].alias("trips"),
    )
    trip_requests_df = raw_df.filter(col("trips").isNull()).drop("trips")
    batches_df = raw_df.filter(col("trips").isNotNull()).drop("payload")
    typed_batches_df = batches_df.withColumn(
        "trips", transform("trips", _parse_batch_trip)
    )
    return {
        "trip_requests": trip_requests_df.withColumnRenamed("id", "request_id"),
        "batch_requests": typed_batches_df.withColumnRenamed("id", "batch_id"),
    }


def validate_batches(batches_df: DataFrame) -> DataFrame:
    """Add total and invalid trip counts to each batch, rejecting batches with any invalid trip."""

    def get_index_if_invalid(trip: Column, index: Column) -> Column:
        required_fields = (name for name in TRIP_FIELDS if name not in OPTIONAL_FIELDS)
        return when(
            ~reduce(
                and_, (_is_valid_value(name, trip[name]) for name in required_fields)
            ),
            index,
        )

    n_invalid = zeroifnull(array_size("_invalid"))
    validation_columns = {
        "n_trips": array_size("trips"),
        "n_invalid": n_invalid,
        "first_invalid": get("_invalid", 0),
        "accepted": col("trips").isNotNull() & (n_invalid == 0),
    }
    invalid_indices = array_compact(transform("trips", get_index_if_invalid))
    return (
        batches_df.withColumn("_invalid", invalid_indices)
        .withColumns(validation_columns)
        .drop("_invalid")
    )


def get_rejected_batches(checked: DataFrame) -> DataFrame:
    return checked.filter(~col("accepted")).drop("accepted")


def explode_batch_trips(checked: DataFrame) -> DataFrame:
    """Explode validated batches into one row per trip, with its zero-based index in the batch."""
    return (
        checked.select(
            "batch_id", "accepted", posexplode("trips").alias("trip_index", "trip")
        )
        .select("batch_id", "trip_index", "accepted", "trip.*")
        .fillna(0, list(OPTIONAL_FIELDS))
    )
