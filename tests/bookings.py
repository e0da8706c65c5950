"""Small test datasets. All names, requests and malformed records are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinwise.domain import FEATURES, TEXT_FEATURES
from cabinwise.sources.tables import SCHEMAS, table_path

NEW_YEAR = datetime(2024, 1, 1)
TRIP = {
    "price": 900.0,
    "distance": 600.0,
    "flight_hours": 1.5,
    "age": 35,
    "travel_month": 9,
    "agency": "b",
    "gender": "a",
    "company": "c",
    "origin": "a",
    "destination": "b",
}


def append_rows(data_dir: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet file to the named table, so streams never read a partial file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table, table_dir / "_draft")
    (table_dir / "_draft").rename(part_path)


def write_input_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_flight_leg(
    line_no: int, travel_code: int | None, **overrides: object
) -> tuple:
    defaults = {
        "user_code": 1,
        "origin": "a",
        "destination": "b",
        "flight_type": "economic",
        "price": 500.0,
        "flight_hours": 2.0,
        "distance": 800.0,
        "agency": "a",
        "flight_date": "03/04/2022",
    }
    return (line_no, travel_code, *(defaults | overrides).values())


def make_payload(*omitted_keys: str, **overrides: object) -> str:
    return json.dumps(
        {
            key: value
            for key, value in (TRIP | overrides).items()
            if key not in omitted_keys
        }
    )


def make_bundle(bundle_id: int, saved_at: datetime) -> tuple:
    rng = random.Random(bundle_id)
    features = [
        {
            "feature": name,
            "labels": (
                rng.sample(["a", "b", "c", "nan"], 3) if name in TEXT_FEATURES else None
            ),
            "mean": rng.uniform(0, 5),
            "scale": (
                400.0
                if name in ("price", "distance", "hotel_total")
                else rng.uniform(5, 20)
            ),
            "weights": [rng.gauss(0, 1) for _ in range(3)],
        }
        for name in FEATURES
    ]
    classes = ["economic", "firstClass", "premium"]
    intercepts = [rng.random() for _ in range(3)]
    return bundle_id, saved_at, f"linear_{bundle_id}", classes, intercepts, features


def make_learnable_bookings(class_sizes: dict[str, int]) -> dict[str, list[tuple]]:
    """Generate bookings whose class correlates with price per km and, more weakly, with agency."""
    rng = random.Random(7)
    users = [
        (
            code,
            rng.choice("xyz"),
            f"user {code}",
            rng.choice(["male", "female"]),
            21 + code,
        )
        for code in range(40)
    ]
    flights, hotels = [], []
    for class_index, (class_name, size) in enumerate(class_sizes.items()):
        for _ in range(size):
            code, distance = len(flights), rng.uniform(400, 900)
            fields = {
                "user_code": rng.randrange(40),
                "flight_type": class_name,
                "price": round(distance * (1 + class_index) * rng.uniform(0.9, 1.1), 2),
                "distance": distance,
                "agency": rng.choice(["abc"[class_index], "abc"[class_index], "d"]),
                "flight_date": f"{rng.randint(1, 12)}/1/{rng.randint(2021, 2023)}",
            }
            flights.append(make_flight_leg(code, code, **fields))
            if rng.random() < 0.4:
                nights = rng.randint(1, 4)
                hotels.append(
                    (code, 1, "Inn", "b", nights, 90.0, 90.0 * nights, "1/1/2022")
                )
    return {"users": users, "flights": flights, "hotels": hotels}


def _make_edge_case_bookings() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    # Strings that differ only in case, whitespace or Unicode normalization, plus two characters
    # that sort differently by code point than in UTF-16.
    texts = [None, "", "a", "b", "A", "a ", "nan", "é", "é", "～", "\U0001f6eb"]
    ages = [None, 0, 20, 21, 30, 31, 40, 41, 50, 51, 65, 66, 130, 25, 45]
    genders = [None, "male", "female", "none", "Male"]
    classes = ["economic", "premium", "firstClass"] * 4 + [None, "Economic", "premium "]
    dates = [
        "3/4/2022",
        "03/04/2022",
        "2/29/2024",
        "12/31/2021",
        "7/15/2022",
        "1/9/2024",
    ] * 5 + [
        None,
        "",
        "2/29/2023",
        "13/01/2022",
        "0/1/2022",
        " 3/4/2022",
        "3/4/2022\n",
        "3/4/22",
        "2022-03-04",
        "٣/4/2022",
        "1/1/0000",
    ]

    def random_amount(high: float) -> float | None:
        typical = round(rng.uniform(0, high), 2)
        return rng.choice(
            [None, 0.0, -0.0, -1.0, -0.5, -high, 40 * high] + [typical] * 20
        )

    users = [
        (code, rng.choice(texts), rng.choice(texts), rng.choice(genders), age)
        for code, age in enumerate(ages)
    ]
    flights = [
        (
            rng.choice([None, *range(140)]),
            rng.choice([None, 99, *range(14), *[3] * 8]),
            rng.choice(texts),
            rng.choice(texts),
            rng.choice(classes),
            random_amount(2000),
            random_amount(3),
            random_amount(900),
            rng.choice(texts),
            rng.choice(dates),
        )
        for _ in range(260)
    ]
    flights += flights[:20]
    hotels = [
        (
            rng.choice([None, *range(150), *[5] * 40]),
            rng.choice([None, 99, *range(15)]),
            rng.choice(texts),
            rng.choice(texts),
            rng.choice([None, 0, 1, 2, 3, 90]),
            random_amount(300),
            random_amount(900),
            rng.choice(dates),
        )
        for _ in range(120)
    ]
    line_numbers = rng.sample(range(1000), len(flights))
    numbered_flights = [(line_no, *row) for line_no, row in zip(line_numbers, flights)]
    return {"users": users, "flights": numbered_flights, "hotels": hotels + hotels[:9]}


def _make_edge_case_csv_lines() -> list[tuple]:
    """Build a mix of valid and deliberately corrupted CSV lines."""
    lines_by_dataset = {
        "users": [
            "code,company,name,gender,age",
            "1,Acme,Ann,female,30",
            "1,Acme,Ann,female,30",
            "",
            '"2","A, ""B""","",none,"-4"',
            ",,,,",
            "3,a,b,c",
            "3,a,b,c,4,",
            '4,a,"open,c,5',
            '5,a"b,c,d,6',
            '6,"a"b,c,d,7',
            "7,a,b,c,2147483648",
            "8,a,b,c, 9",
            "+9,a,b,c,1",
            " ",
            "9223372036854775808,a,b,c,1",
            "-9223372036854775808,a,b,c,007",
            "1,a,b,c,1.0",
            '10,"' + 'long "" ' * 5000 + '",#,\\,1',
        ],
        "flights": [
            "header",
            "1,2,a,b,economic,10.5,1,-3.25,x,2/29/2024",
            "1,2, a ,b,,,,,x,",
            "1,2,a,b,c,1e3,1,3,x,1/1/2024",
            "1,2,a,b,c,NaN,1,3,x,1/1/2024",
            "1,2,a",
            "",
            "1,2,a,b,c,.5,1,3,x,1/1/2024",
            "1,2,a,b,c,5.,1,3,x,2/30/2024",
            '1,2,"a,b","""",c,"7",1,3,x,"12/01/2021"',
        ],
        "hotels": ["header", "1,2,Inn,a,3,,,", '1,2,Inn,a,3,"12,50",4,1/1/2022'],
        "trains": ["header", "1,a,b,c,2"],
    }
    lines = [
        (dataset, f"{dataset}.csv", file_line, text)
        for dataset, texts in lines_by_dataset.items()
        for file_line, text in enumerate(texts, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_edge_case_requests() -> dict[str, list[tuple]]:
    """Build a mix of valid and deliberately malformed requests."""
    payloads = [
        make_payload(),
        make_payload(price=-1),
        None,
        "",
        "{}",
        "null",
        "3",
        '"text"',
        f"[{make_payload()}]",
        make_payload()[:-9],
        make_payload() + " x",
        make_payload() + "," + make_payload(),
        f" \n{make_payload()}\t",
        *(
            make_payload(age=age)
            for age in (17, 18, 20, 21, 30, 41, 65, 66, 100, 101, 35.0, 35.5)
        ),
        *(
            make_payload(age=age)
            for age in ("35", "35.0", " 35", "3e1", "+35", True, None, [35])
        ),
        *(
            make_payload(price=price)
            for price in ("-0.5", "1.", "NaN", "", {"amount": 1}, 1e3, 0)
        ),
        *(
            make_payload(agency=agency)
            for agency in ("", "A", "unheard of", 7, None, {"id": 3})
        ),
        make_payload(hotel_days=2, hotel_total="310.5", hotel_booked=1),
        make_payload(hotel_total=-2),
        make_payload(hotel_days=None),
        make_payload(hotel_days=2.5),
        make_payload(hotel_days=10**10),
        make_payload("price", "origin", Price=1),
        make_payload(travel_month=13),
        make_payload(note=[{}]),
    ]
    trip_requests = [
        (request_id, NEW_YEAR + timedelta(hours=9 * request_id), payload)
        for request_id, payload in enumerate(payloads)
    ]
    trip_lists = [
        None,
        [],
        [TRIP],
        [TRIP, None],
        [TRIP, TRIP, TRIP | {"age": 17}, TRIP | {"origin": None}],
        [
            TRIP | {"price": -1.0},
            TRIP | {"agency": "", "hotel_days": 2},
            TRIP | {"age": 100},
        ],
        [TRIP | {"hotel_total": -5.0}],
        [TRIP | {"travel_month": 0}],
    ]
    batches = [(batch_id, NEW_YEAR, trips) for batch_id, trips in enumerate(trip_lists)]
    return {
        "trip_requests": trip_requests + trip_requests[:3],
        "batch_requests": batches + batches[:3],
    }


def _make_edge_case_history() -> dict[str, list[tuple]]:
    """Build a mix of valid and deliberately malformed run records and tracking entries."""

    def make_run_record(timestamp: str | None, **models: object) -> str:
        return json.dumps(
            {"timestamp": timestamp, "models": models, "best": "b"}, indent=2
        )

    latest = make_run_record(
        "20240301", a={"f1": 0.9, "accuracy": 1}, b={"f1": 0.9, "recall": "0.5"}
    )
    run_files = {
        "metrics_1.json": make_run_record(
            "20240101", a={"f1": 0.71234}, b={"f1": None, "precision": True}
        ),
        "metrics_2.json": latest,
        "metrics_2_copy.json": latest,
        "metrics_3.json": make_run_record("20240401"),
        "metrics_4.json": make_run_record(
            None, **{' odd, "name"\n': {"f1": 0.1}, "": {}, "c": 3}
        ),
        "metrics_5.json": latest[:-20],
        "metrics_6.json": "",
        "metrics_7.json": f"[{latest}]",
        "metrics_8.json": '{"timestamp": "20240501", "models": [1]}',
        "metrics_9.json.tmp": make_run_record("20250101", a={"f1": 1}),
        "Metrics_10.json": make_run_record("20250101", a={"f1": 1}),
    }
    entries = [
        *((run, "tag", "model_type", "forest", None, 0) for run in (1, 2, 3, 4)),
        (1, "metric", "f1_weighted", None, 0.5, 2),
        (1, "metric", "f1_weighted", None, 0.9, 1),
        (2, "metric", "f1_weighted", None, 0.1, 1),
        (2, "metric", "f1_weighted", None, 0.5, 1),
        (3, "metric", "f1_weighted", None, 0.8, 1),
        (3, "metric", "f1_weighted", None, None, 2),
        (5, "metric", "f1_weighted", None, 0.7, 1),
        (5, "param", "model_type", "x", None, 1),
        (1, "param", "train_size", "010", None, 0),
        (2, "param", "train_size", "-1", None, 0),
        (3, "param", "test_size", "9" * 20, None, 0),
        (4, "param", "test_size", " 1", None, 0),
    ]
    rng = random.Random(5)
    classes = ["economic", "premium", "firstClass", None]
    label_pairs = [
        (rng.choice(classes), rng.choice([*classes, "error"])) for _ in range(30)
    ]
    predictions = [
        (sample_id, run, model, actual, "premium" if model == "constant" else predicted)
        for run, models in (
            ("one", ["a", "boosted_trees", "random_forest"]),
            ("two", ["constant"]),
        )
        for model in models
        for sample_id, (actual, predicted) in enumerate(label_pairs)
    ]
    return {
        "run_files": list(run_files.items()),
        "tracking_entries": [
            (entry_id, *entry, NEW_YEAR + timedelta(seconds=offset_seconds))
            for entry_id, (*entry, offset_seconds) in enumerate(entries)
        ],
        "holdout_predictions": [
            *predictions,
            *predictions[:7],
            (0, "three", "a", None, "premium"),
        ],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with many nulls, duplicates, ties, boundary values and malformed records."""
    saved_at_offsets = {
        7: timedelta(hours=18),
        9: timedelta(days=6),
        8: timedelta(days=12),
    }
    return {
        **_make_edge_case_bookings(),
        **_make_edge_case_requests(),
        **_make_edge_case_history(),
        "export_lines": _make_edge_case_csv_lines(),
        "model_bundles": [
            make_bundle(bundle_id, NEW_YEAR + offset)
            for bundle_id, offset in saved_at_offsets.items()
        ],
    }
