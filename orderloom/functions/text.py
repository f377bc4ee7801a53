"""String trimming and SQL quoting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x0009, 0x000E),
        *(0x0020, 0x0085, 0x00A0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_text_sql(name: str) -> str:
    """Return SQL that trims a string column and replaces empty results with null.

    Most values start and end with visible ASCII. A fast path checks the first and last bytes to
    avoid searching the full whitespace set for those values.
    """
    column = quoted(name)
    starts_with_visible = f"{column} >= '!' AND {column} < '~'"
    ends_with_visible = f"substring(binary({column}), -1) BETWEEN X'21' AND X'7E'"
    trimmed = f"nullif(btrim({column}, {sql_string_literal(WHITE_SPACE)}), '')"
    return f"if({starts_with_visible} AND {ends_with_visible}, {column}, {trimmed})"


def clean_text(name: str) -> Column:
    """Trim a string column and replace empty results with null."""
    return F.expr(clean_text_sql(name))
