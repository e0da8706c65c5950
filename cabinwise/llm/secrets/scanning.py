"""Scan texts for pattern matches and key-like tokens, then filter the tokens in a second pass.

Each token is tested for randomness and dismissed as ordinary text if the tests reject it. The
Benjamini-Hochberg procedure sets the threshold across the corpus, bounding the expected fraction of
dismissed tokens that are actually random. Statistical power grows with token length, so each length
bucket has its own threshold, and tokens too short to test are never reported.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabinwise.llm.secrets.randomness import infer_alphabet, p_value
from cabinwise.llm.text import map_texts
from cabinwise.workspace import materialize_as_parquet

# Maps each kind to a regex that captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(PATTERNS)
KINDS = (*PATTERN_KINDS, "random")

TOKEN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")
TOKEN_PART = re.compile(r"[A-Za-z0-9]{16,}")
# P-values are rounded up to powers of this ratio so that their histogram is exact.
P_RATIO = 0.9
MIN_P_VALUE = 1e-30

SPAN_TYPE = pa.struct({"start": pa.int64(), "kind": pa.int32(), "end": pa.int64()})
TESTED_TOKEN_TYPE = pa.struct({"span": SPAN_TYPE, "p_value": pa.float64()})
SCAN_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "matches": pa.list_(SPAN_TYPE),
        "tokens": pa.list_(TESTED_TOKEN_TYPE),
    }
)

Span = tuple[int, int, int]


def _find_matching_rows(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return the index and text of each matching row. Arrow filters much faster than Python."""
    rows = np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))
    return zip(rows, texts.take(rows).to_pylist())


def _score_token(token: str, start: int, end: int) -> list[tuple[Span, float]]:
    alphabet = infer_alphabet(token)
    return (
        [((start, KINDS.index("random"), end), p_value(token, alphabet))]
        if alphabet
        else []
    )


def _find_candidate_tokens(text: str, rate: float) -> Iterator[tuple[Span, float]]:
    """Yield the span and p-value of each key-like token.

    If a token does not look random as a whole, its alphanumeric parts are tested separately.
    """
    for match in TOKEN.finditer(text):
        token_scores = _score_token(match[1], *match.span())
        if match[1].isalnum() or any(p > rate for _, p in token_scores):
            yield from token_scores
        else:
            parts = TOKEN_PART.finditer(text, *match.span())
            part_scores = [
                score for part in parts for score in _score_token(part[0], *part.span())
            ]
            yield from part_scores or token_scores


def _scan_batch(
    rate: float, whole_matches: bool, batch: pa.RecordBatch
) -> pa.RecordBatch:
    matches, tokens = ([[] for _ in range(batch.num_rows)] for _ in range(2))
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for row, text in _find_matching_rows(batch["text"], pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_length:
                    start, end = match.span(0 if whole_matches else 1)
                    matches[row].append((start, kind, end))
    for row, text in _find_matching_rows(batch["text"], TOKEN.pattern):
        pattern_spans = sorted(matches[row])
        max_ends = [0, *accumulate((end for _, _, end in pattern_spans), max)]
        for span, p in _find_candidate_tokens(text, rate):
            if max_ends[bisect_right(pattern_spans, span)] < span[-1]:
                tokens[row].append((span, p))
    return pa.record_batch(
        [batch["doc_id"], matches, tokens], schema=SCAN_RESULT_SCHEMA
    )


def _length_bucket(token: Column) -> Column:
    """Bucket the token's length on a log scale, with two buckets per doubling."""
    return floor(2 * log2(token["span"]["end"] - token["span"]["start"]))


def _p_value_bucket(token: Column) -> Column:
    return floor(log(P_RATIO, greatest(token["p_value"], lit(MIN_P_VALUE))))


def find_dismissal_thresholds(tokens: DataFrame, rate: float) -> dict[int, int]:
    """Return the minimum `step` at which tokens are dismissed, keyed by `length_class`.

    Length buckets with no dismissed tokens are omitted. A token's p-value is at most
    `P_RATIO ** step`. There are fewer than 64 length buckets.
    """
    window = Window.partitionBy("length_class")
    cumulative_count = F.sum("count").over(window.orderBy(desc("step")))
    thresholds = (
        tokens.groupBy("length_class", "step")
        .count()
        .withColumn("allowed", rate * cumulative_count / F.sum("count").over(window))
        .where(F.pow(P_RATIO, "step") <= col("allowed"))
        .groupBy("length_class")
        .agg(F.min("step"))
    )
    return dict(thresholds.collect())


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, whole_matches: bool = False
) -> DataFrame:
    """Scan each row's `text` and return its `doc_id` and secret `spans` (`kind`, `start`, `end`).

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then in `KINDS`
    order. An assignment's span covers only its value, or with `whole_matches`, everything from the
    keyword to the end of the value. A `random` span is a token that passes the randomness tests
    and is not contained in any pattern's span.

    Null or empty texts have no spans. Rows with null or duplicate ids are scanned normally.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    scan = partial(_scan_batch, false_discovery_rate, whole_matches)
    scanned = materialize_as_parquet(
        map_texts(texts, scan, from_arrow_schema(SCAN_RESULT_SCHEMA))
    )
    token = col("token")
    tokens = scanned.select(explode("tokens").alias("token")).select(
        _length_bucket(token).alias("length_class"),
        _p_value_bucket(token).alias("step"),
    )
    min_steps = find_dismissal_thresholds(tokens, false_discovery_rate)
    thresholds = lit(
        [float(min_steps.get(length_class, np.inf)) for length_class in range(64)]
    )
    random_tokens = F.filter(
        "tokens",
        lambda token: _p_value_bucket(token) < thresholds[_length_bucket(token)],
    )
    spans = transform(
        sort_array(concat("matches", random_tokens["span"])),
        lambda span: struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))
