import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, when

from cabinwise.operators import joins, ordering


@pytest.fixture
def amounts(spark):
    """Return skewed rows, including a hot key and a null key, as a list and a DataFrame."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["cold", None]
    rows = [(rng.choice(keys), position, rng.randint(-5, 9)) for position in range(400)]
    return rows, spark.createDataFrame(rows, "key string, place int, amount int")


def expected_totals(rows):
    expected = {}
    for key in {row[0] for row in rows}:
        _, positions, values = zip(*(row for row in rows if row[0] == key))
        for position, running_total in zip(positions, accumulate(values)):
            expected[position] = running_total, sum(values)
    return expected


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_match_python_reference(request, amounts, sliced):
    if sliced:
        request.getfixturevalue("many_partitions")
    rows, df = amounts
    slices = ordering.SortedSlices.of(df, ["key"], ["place"])
    totals = slices.running_totals({"x": col("amount")})
    assert {
        r.place: (r.running_x, r.total_x) for r in totals.collect()
    } == expected_totals(rows)


def test_rows_are_numbered_across_slices(amounts, many_partitions):
    rows, df = amounts
    numbered = ordering.with_row_number(
        df, ["key"], [desc("place")], "number"
    ).collect()
    assert len(numbered) == len(rows)
    for row in numbered:
        assert row.number == sum(
            key == row.key and position >= row.place for key, position, _ in rows
        )


def test_table_above_row_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    small, large = spark.range(10), spark.range(11)
    assert joins.broadcast_if_small(large) is large
    assert joins.broadcast_if_small(small) is not small
    assert joins.broadcast_if_small(small).collect() == small.collect()


def test_salting_splits_hot_key_and_replicates_lookup_row(spark):
    skewed = spark.range(900).withColumn(
        "key", when(col("id") < 600, -1).otherwise(col("id"))
    )
    lookup = skewed.select("key").distinct()
    lookup, skewed = joins.salt_hot_keys(lookup, skewed, "key", col("id"), share=100)
    bucket_sizes = Counter((row.key, row._salt) for row in skewed.collect())
    assert max(bucket_sizes.values()) < 150
    assert sorted(bucket_sizes) == sorted(map(tuple, lookup.collect()))


def test_salted_left_join_preserves_duplicates_and_unmatched_parents(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    parents = spark.createDataFrame([(1,), (2,), (3,), (None,)], "key int")
    children = spark.createDataFrame(
        [(1, "copy")] * 40 + [(2, None), (4, "orphan"), *[(None, "keyless")] * 5],
        "key int, child string",
    )
    joined = joins.left_join_many(parents, children, "key").collect()
    assert Counter(joined) == Counter(parents.join(children, "key", "left").collect())
