"""Streaming jobs that maintain the flights, trips, booking volume and user spend tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit, trunc

from cabinwise.functions.dates import parse_booking_date
from cabinwise.functions.measures import sum_or_zero
from cabinwise.sources import exports
from cabinwise.sources.tables import stream_table
from cabinwise.streaming.copies import deduplicate_stream
from cabinwise.streaming.keyed import KeyedTable, MergeRule
from cabinwise.streaming.sinks import AppendTable, append_to_tables, run_stream
from cabinwise.workspace import resolve_output_dir


def _upsert_stream(
    rows: DataFrame, name: str, rule: MergeRule, out_dir: str | None, every: str | None
) -> DataFrame:
    output_path = resolve_output_dir(rows.sparkSession, out_dir)
    table = KeyedTable(rows.sparkSession, f"{output_path}/{name}", rows.schema, rule)
    run_stream(rows, table.upsert, output_path, every)
    return table.read()


def stream_flight_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest flight CSV lines into `flights` or `quarantine` and return each line's outcome."""
    output_path = resolve_output_dir(spark, out_dir)
    parsed_df = exports.parse_lines(
        stream_table(spark, data_dir, "export_lines"), "flights"
    )
    transforms = {
        "flights": partial(exports.loaded_rows, dataset="flights"),
        "quarantine": exports.quarantined_lines,
    }
    run_stream(
        parsed_df, append_to_tables(output_path, **transforms), output_path, every
    )
    loaded_df, quarantined_df = (
        AppendTable(f"{output_path}/{name}").read(spark, transform(parsed_df).schema)
        for name, transform in transforms.items()
    )
    return loaded_df.select(
        col("line_no").alias("line_id"),
        lit("loaded").alias("outcome"),
        *exports.field_names("flights"),
    ).unionByName(
        quarantined_df.select("line_id", col("reason").alias("outcome")),
        allowMissingColumns=True,
    )


def stream_booking_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily and monthly bookings and revenue into `volume`, including late-arriving legs."""
    day = col("day")
    periods = create_map(lit("day"), day, lit("month"), trunc(day, "month"))
    volume_df = (
        stream_table(spark, data_dir, "flights")
        .select("price", parse_booking_date("flight_date").alias("day"))
        .select("price", explode(periods).alias("grain", "period_start"))
        .filter(col("period_start").isNotNull())
        .groupBy("grain", "period_start")
        .agg(count("*").alias("bookings"), sum_or_zero("price").alias("revenue"))
    )
    return _upsert_stream(
        volume_df, "volume", MergeRule(["grain", "period_start"]), out_dir, every
    )


def stream_trip_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each trip's first exported leg and leg count into `trips`.

    The sink table merges late-arriving legs into their trips, so the query itself is stateless.
    """
    flights_df = stream_table(spark, data_dir, "flights").filter(
        col("travel_code").isNotNull()
    )
    value_cols = flights_df.drop("travel_code").columns
    legs_df = flights_df.select(
        "travel_code", *value_cols, lit(1).cast("bigint").alias("n_legs")
    )
    rule = MergeRule(["travel_code"], lowest="line_no", summed=["n_legs"])
    return _upsert_stream(legs_df, "trips", rule, out_dir, every)


def stream_user_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each user's trip count, hotel nights, and flight and hotel spend into `spend`.

    A trip is counted when its first leg arrives. Deduplication state is keyed by user and trip,
    so a shared account's trips don't accumulate in a single state entry.
    """
    legs_df = stream_table(spark, data_dir, "flights")
    dedup_keys = ["user_code", "travel_code"]
    new_trips_df = deduplicate_stream(legs_df.select(dedup_keys).dropna(), dedup_keys)
    stays_df = stream_table(spark, data_dir, "hotels").select(
        "user_code", "total", "nights"
    )
    spend_df = (
        legs_df.select("user_code", "price")
        .unionByName(new_trips_df, allowMissingColumns=True)
        .unionByName(stays_df, allowMissingColumns=True)
        .filter(col("user_code").isNotNull())
        .groupBy("user_code")
        .agg(
            count("travel_code").alias("total_trips"),
            sum_or_zero("price").alias("flight_spend"),
            sum_or_zero("total").alias("hotel_spend"),
            sum_or_zero("nights").alias("hotel_nights"),
        )
        .withColumn("total_spend", col("flight_spend") + col("hotel_spend"))
    )
    return _upsert_stream(spend_df, "spend", MergeRule(["user_code"]), out_dir, every)
