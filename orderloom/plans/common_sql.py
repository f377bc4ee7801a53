"""Helpers for building the DuckDB reference queries that the jobs are tested against.

The queries implement each definition as directly as possible, without regard to scale, and
share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Iterable

from orderloom.tables import DOUBLE, TEXT, Table

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def trimmed(text: str) -> str:
    """Return SQL that trims ``text`` and converts empty strings to null."""
    return f"nullif({strip_whitespace(text)}, '')"


def not_nan(number: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def finite(number: str) -> str:
    """Return SQL that casts ``number`` to double and converts non-finite values to null."""
    return f"CASE WHEN isfinite({number}::DOUBLE) THEN {number}::DOUBLE END"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the number of microseconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def comma_join(parts: Iterable[str]) -> str:
    """Join ``parts`` into a comma-separated list."""
    return ", ".join(parts)


def union_all(queries: Iterable[str]) -> str:
    """Combine ``queries`` with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def override_table(name: str, replacement_query: str, query: str) -> str:
    """Shadow table ``name`` in ``query`` with a replacement, which may read the original table."""
    return f"""
    WITH replacement AS MATERIALIZED ({replacement_query})
    FROM (WITH {name} AS (FROM replacement) FROM ({query}))"""


def normalize_table(table: Table) -> str:
    """Return a subquery that trims a table's strings and converts blanks and NaN to null."""
    normalizers = {TEXT: trimmed, DOUBLE: not_nan}
    columns = (
        f"{normalizers.get(f.dataType, str)(f.name)} AS {f.name}" for f in table.schema
    )
    return f"(SELECT {comma_join(columns)} FROM {table.name})"


def staged(table: Table) -> str:
    """Return a subquery that normalizes a table, drops rows with nulls and deduplicates."""
    return f"(SELECT DISTINCT * FROM {normalize_table(table)} WHERE COLUMNS(*) IS NOT NULL)"
