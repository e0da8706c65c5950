"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabinwise.sources.tables import create_literal_table

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo shi".split(),
    "bb": "sch ung ber lich keit ein ge ü".split(),
    "cc": "eau oi que ment é le tion an".split(),
}
# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    row key salt salts content digest size draw copies group node root start anchor home fingerprint
    text_hash verdict part ids payload original record_id spans score kept step stratum repeat
    _place
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "É  é x \U0001f6eb",
    "nul\x00 \x1c \x85",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def create_test_df(
    spark, rows, schema: str = DOCS_SCHEMA, partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns that expose column name collisions."""
    extra_columns = {
        name: lit(f"extra {name}") for name in [*COLLIDING_COLUMNS, "with.dot"]
    }
    return (
        create_literal_table(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(partitions)
    )


def to_multiset(rows) -> Counter:
    """Convert DataFrame or list rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(n_nodes: int, has_edge) -> list[int]:
    """Return the smallest node index in each node's component, with edges given by `has_edge`."""
    roots = [None] * n_nodes
    for start in range(n_nodes):
        if roots[start] is None:
            roots[start], frontier = start, [start]
            for node in frontier:
                for candidate in range(n_nodes):
                    if roots[candidate] is None and has_edge(node, candidate):
                        roots[candidate] = start
                        frontier.append(candidate)
    return roots


def min_non_null(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)
