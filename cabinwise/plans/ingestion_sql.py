"""DuckDB reference queries for ingesting the CSV exports."""

from cabinwise.plans.views_sql import parse_date_sql

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NUMBER_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "INT": "-?[0-9]+",
    "DOUBLE": "-?[0-9]+([.][0-9]+)?",
}
_COLUMN_TYPES = {
    "users": "BIGINT TEXT TEXT TEXT INT".split(),
    "flights": "BIGINT BIGINT TEXT TEXT TEXT DOUBLE DOUBLE DOUBLE TEXT DATE".split(),
    "hotels": "BIGINT BIGINT TEXT TEXT INT DOUBLE DOUBLE DATE".split(),
}


def _cast_sql(expr: str, data_type: str) -> str:
    if data_type in _NUMBER_PATTERNS:
        pattern = _NUMBER_PATTERNS[data_type]
        return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"
    return parse_date_sql(expr) if data_type == "DATE" else expr


def parsed_records_sql(dataset: str) -> str:
    """Build a subquery that parses CSV lines into `outcome`, `texts` and typed fields v1..vN."""
    column_types = dict(enumerate(_COLUMN_TYPES[dataset], start=1))
    casts = ", ".join(
        f"{_cast_sql(f'texts[{i}]', data_type)} AS v{i}"
        for i, data_type in column_types.items()
    )
    has_cast_error = " OR ".join(
        f"(texts[{i}] IS NOT NULL AND v{i} IS NULL)" for i in column_types
    )
    return f"""(
        SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{','.join([_CSV_FIELD_PATTERN] * len(column_types))}')
                       THEN 'bad_shape' WHEN {has_cast_error} THEN 'bad_value' ELSE 'loaded' END AS outcome
        FROM (SELECT *, {casts} FROM (
            SELECT *, list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1), lambda f:
                       nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS texts
            FROM export_lines
            WHERE dataset = '{dataset}' AND file_line <> 1 AND line_text <> '')))"""


LOAD_SUMMARY = " UNION ALL ".join(
    f"""SELECT dataset, outcome, count(*) AS n_lines,
               (sum(len(texts) - list_count(texts)) FILTER (outcome = 'loaded'))::BIGINT
                   AS null_fields,
               sum({amount_expr}) FILTER (outcome = 'loaded') AS amount,
               min({date_expr}) FILTER (outcome = 'loaded') AS first_date,
               max({date_expr}) FILTER (outcome = 'loaded') AS last_date
        FROM {parsed_records_sql(dataset)} GROUP BY dataset, outcome"""
    for dataset, amount_expr, date_expr in (
        ("users", "NULL::DOUBLE", "NULL::DATE"),
        ("flights", "coalesce(v6, 0)", "v10"),
        ("hotels", "coalesce(v7, 0)", "v8"),
    )
)
