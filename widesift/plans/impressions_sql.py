"""DuckDB SQL for the ``impressions`` results, plus fragments shared by the other SQL modules."""

from collections.abc import Iterable

from widesift.functions.columns import FEATURE_RANGES

MISSING_PCT = "100 * (count(*) - count(x)) / count(*)"


def parsed(expr: str) -> str:
    """Build SQL that parses a string as a double (including infinities), or null if invalid."""
    number_pattern = (
        r"(?i)^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity))\s*$"
    )
    return f"TRY_CAST(regexp_extract({expr}, '{number_pattern}', 1) AS DOUBLE)"


LABEL = f"CASE {parsed('y')} WHEN 0 THEN 0 WHEN 1 THEN 1 END"

GROUP = (
    "CASE WHEN column_name = 'y' THEN 'target' WHEN column_name LIKE 'id%' THEN 'ids' "
    + " ".join(
        f"WHEN TRY_CAST(regexp_extract(column_name, '^f([1-9][0-9]*)$', 1) AS INT)"
        f" BETWEEN {first} AND {last} THEN '{group}'"
        for group, (first, last) in FEATURE_RANGES.items()
    )
    + " END"
)


def columns(table: str) -> str:
    """Build a schema subquery with ``column_name``, ``column_type`` and 1-based ``position``."""
    return f"""(
        SELECT name AS column_name, type AS column_type, cid + 1 AS position
        FROM pragma_table_info('{table}')
    )"""


def unpivot_sql(table: str, pattern: str = ".*", **passthrough: str) -> str:
    """Build a subquery that unpivots the columns matching ``pattern`` to one row per cell.

    Each row has ``raw`` (the text, null if missing), ``parsed`` (its double value) and ``x``
    (``parsed`` if finite, otherwise null).
    """
    passthrough_sql = "".join(
        f", {expr} AS {name}" for name, expr in passthrough.items()
    )
    return f"""(
        SELECT *,
            CASE WHEN column_type NOT IN ('DOUBLE', 'FLOAT') THEN spelled
                 WHEN spelled = '-0.0' THEN '0.0'
                 WHEN spelled NOT LIKE '%nan' THEN spelled END AS raw,
            {parsed("spelled")} AS parsed,
            CASE WHEN isfinite(parsed) THEN parsed END AS x
        FROM (
            FROM (SELECT COLUMNS('^(?:{pattern})$')::VARCHAR{passthrough_sql} FROM {table})
            UNPIVOT INCLUDE NULLS (spelled FOR column_name IN (COLUMNS('^(?:{pattern})$')))
        ) JOIN {columns(table)} USING (column_name)
    )"""


def unpivot_tables_sql(tables: Iterable[str], pattern: str = ".*") -> str:
    """Union the ``unpivot_sql`` subqueries of several tables, adding a ``table_name`` column."""
    queries = (
        f"SELECT '{table}' AS table_name, * FROM {unpivot_sql(table, pattern)}"
        for table in tables
    )
    return f"({' UNION ALL '.join(queries)})"


ALL_CELLS = unpivot_sql("train_data")
FEATURE_CELLS = unpivot_sql("train_data", "f.*")
LABELLED_CELLS = (
    f"(FROM {unpivot_sql('train_data', 'f.*', label=LABEL)} WHERE label IS NOT NULL)"
)

PARQUET_SCAN = "SELECT * FROM train_data"

SELECT_BY_PREFIX = "SELECT COLUMNS('^id') FROM train_data"
