"""Fuzz tests comparing Spark parsing with Python's parsers on corrupted synthetic text."""

import json
import math
import random
import re
from datetime import date

from pyspark.sql.functions import col

from cabinwise.domain import TEXT_FEATURES
from cabinwise.functions.dates import parse_booking_date
from cabinwise.sources import requests
from cabinwise.sources.tables import create_literal_table
from tests import bookings

JSON_FRAGMENTS = [
    *"{}[],:\"\\ \t\n-+.eE019'/",
    "null",
    "true",
    "NaN",
    '"7"',
    "[1]",
    "\\u0061",
    "\ufeff",
    "\0",
]


def generate_corrupted_texts(originals, fragments, count=4000):
    """Return distinct texts with up to three random insertions, replacements or deletions."""
    rng, texts = random.Random(5), set()
    for text in rng.choices(originals, k=count):
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.randint(0, 2) :]
            )
        texts.add(text)
    return sorted(texts)


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def find_invalid_fields(payload):
    def is_valid(name, value):
        if name in TEXT_FEATURES:
            return isinstance(value, str)
        if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            value = float(value)
        if not isinstance(value, float) or math.isinf(value):
            return False
        low, high = requests.FIELD_RANGES.get(name, (-math.inf, math.inf))
        return low <= value <= high and (
            value.is_integer() or name in requests.AMOUNT_FIELDS
        )

    if (parsed := parse_json_object(payload)) is None:
        return "payload"
    trip = dict.fromkeys(requests.OPTIONAL_FIELDS, 0.0) | parsed
    invalid_fields = (
        name for name in requests.TRIP_FIELDS if not is_valid(name, trip.get(name))
    )
    return ",".join(sorted(invalid_fields))


def test_request_validation_matches_python_reference(spark):
    originals = [
        bookings.make_payload(),
        bookings.make_payload(
            age="35.0", hotel_days=2, hotel_total="-12.5", note={"a": [1, None]}
        ),
        bookings.make_payload(price=[900], agency={"k": 1, "k1": 2}, hotel_booked=True),
    ]
    payloads = generate_corrupted_texts(originals, JSON_FRAGMENTS)
    validated = requests.validate_requests(
        create_literal_table(spark, zip(payloads), "payload string")
    )
    bad_fields = dict(validated.select("payload", "bad_fields").collect())
    assert [
        text for text in payloads if bad_fields[text] != find_invalid_fields(text)
    ] == []


def parse_csv_fields(line):
    """Parse a CSV line character by character; return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_booking_date_parsing_matches_python_reference(spark):
    def parse_date(text):
        parts = re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
        try:
            return parts and date(int(parts[3]), int(parts[1]), int(parts[2]))
        except ValueError:
            return None

    texts = generate_corrupted_texts(
        ["2/29/2000", "12/31/2023", "10/09/1582"], [*"0123459/- \nT", "٣"]
    )
    df = create_literal_table(spark, zip(texts), "text string")
    parsed_dates = dict(df.select("text", parse_booking_date(col("text"))).collect())
    assert parsed_dates == {text: parse_date(text) for text in texts}
