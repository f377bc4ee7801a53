"""Strict parsing of single-line CSV and JSON records.

Spark's CSV and JSON parsers are permissive with malformed input. These expressions detect
malformed lines and allow each file to have its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import empty_as_null, strip

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split an RFC 4180 line into unquoted, trimmed fields; return null on malformed quoting."""
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    field_pattern = rf'("(?:[^"]++|"")*+"|[^"{separator}]*+)[{separator}]'
    terminated_line = F.concat(line, F.lit(separator))
    plain_fields = F.transform(F.split(line, f"\\{separator}"), strip)
    quote_aware_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(field_pattern)), _unquote
    )
    return F.when(~line.contains('"'), plain_fields).when(
        terminated_line.rlike(rf"^(?:{field_pattern})++\z"), quote_aware_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return strip(F.when(field.startswith('"'), unescaped).otherwise(field))


def get_field_by_name(fields: Column | str, names: Column | str, name: str) -> Column:
    """Return the field at the first match of ``name`` in ``names``, or null if empty or missing."""
    return empty_as_null(F.get(fields, (F.array_position(names, name) - 1).cast("int")))


def parse_json_object(line: Column) -> Column:
    """Parse a line into a string map, or return null unless it is exactly one JSON object."""
    # Wrap the line in an array so the parser reads all of it instead of stopping after one value.
    json_array = F.concat(F.lit("["), line, F.lit(",{}]"))
    objects = F.from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return F.when(F.size(objects) == 2, F.get(objects, 0))


def get_json_member(json_map: Column, key: str) -> Column:
    """Return the trimmed value whose trimmed key equals ``key``, or null if blank or missing."""
    keys, values = (
        F.transform(extract(json_map), strip) for extract in (F.map_keys, F.map_values)
    )
    return get_field_by_name(values, keys, key)
