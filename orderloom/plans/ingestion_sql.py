"""DuckDB reference queries for the ingestion jobs."""

from __future__ import annotations

from orderloom.plans.common_sql import (
    comma_join,
    staged,
    strip_whitespace,
    normalize_table,
    trimmed,
    union_all,
)
from orderloom.tables import ITEMS, ORDER_TIMESTAMPS, ORDERS, SELLER_EXTRACTS, SOURCES

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ORDER_COLUMNS = comma_join(ORDERS.columns)

# Snapshot size is omitted because it depends on the Parquet writer.
STAGING_COUNTS = union_all(
    f"""SELECT '{table.name}' AS table_name, total AS rows_read,
               total - whole AS rows_incomplete, whole - kept AS rows_repeated, kept AS rows_kept
        FROM (SELECT (SELECT count(*) FROM {table.name}) AS total,
                     (SELECT count(*) FROM {normalize_table(table)} WHERE COLUMNS(*) IS NOT NULL) AS whole,
                     (SELECT count(*) FROM {staged(table)}) AS kept)"""
    for table in SOURCES
)


def _split_lines(extension: str, separator: str) -> str:
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}]*)'
    unquote_sql = (
        """CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return f"""
    SELECT file_name, line_no, line_text,
           CASE WHEN regexp_full_match(line_text, '{field_pattern}({separator}{field_pattern})*') THEN
               [{strip_whitespace(unquote_sql)}
                FOR f IN regexp_extract_all(line_text || '{separator}', '{field_pattern}{separator}', 1)]
           END AS fields
    FROM landing_lines WHERE lower(file_name) LIKE '%.{extension}'"""


def _delimited_file_ctes(*split_queries: str) -> str:
    return f"""
    split AS ({union_all(split_queries)}),
    headers AS (
        SELECT file_name, line_no AS header_no, coalesce(fields, []) AS names FROM split
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
    records AS (
        SELECT * FROM split JOIN headers USING (file_name)
        WHERE line_no > header_no AND line_text <> '' AND len(fields) = len(names))"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(names, {name})], '')"


def _parse_amount(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN try({text}::DECIMAL(12, 2)) END"


_CSV_LINES = _split_lines("csv", ",")
_TSV_LINES = _split_lines("tsv", "\t")

ACCEPTED_ITEM_RECORDS = rf"""
WITH {_delimited_file_ctes(_CSV_LINES)},
text AS (
    SELECT file_name, {comma_join(f"{_field(repr(name))} AS {name}" for name in ITEMS.columns)}
    FROM records WHERE len(list_distinct(names)) = len(names)),
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+(\.0+)?')
             THEN try(split_part(order_item_id, '.', 1)::BIGINT) END AS order_item_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '{_DATE_PATTERN}{_TIME_PATTERN}Z?')
              AND shipping_limit_date NOT LIKE '0000%'
             THEN try(shipping_limit_date[:19]::TIMESTAMP) END AS shipping_limit_date,
        {_parse_amount("price")} AS price, {_parse_amount("freight_value")} AS freight_value)
    FROM text)
SELECT * FROM typed WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
"""

FILE_SCHEMAS = f"""
WITH {_delimited_file_ctes(_CSV_LINES)},
named AS (
    SELECT file_name, names, unnest(list_distinct(names || {ITEMS.columns})) AS column_name
    FROM headers),
cells AS (
    SELECT file_name, column_name, list_contains(names, column_name) AS in_header,
           {_field("column_name")} AS cell
    FROM named LEFT JOIN (SELECT file_name, fields FROM records) USING (file_name))
SELECT file_name, column_name,
       CASE WHEN column_name IN {ITEMS.key} THEN 'required'
            WHEN column_name IN {ITEMS.columns} THEN 'optional' ELSE 'unexpected' END AS role,
       in_header, count(cell) AS filled,
       count(*) FILTER (regexp_full_match(cell, '{_NUMBER_PATTERN}')) AS numbers,
       CASE WHEN filled = 0 THEN NULL WHEN numbers < filled THEN 'string'
            WHEN bool_or(cell LIKE '%.%') THEN 'float' ELSE 'integer' END AS inferred_type
FROM cells GROUP BY file_name, column_name, in_header
"""

FOLDER_CONTENTS = f"""
WITH {_delimited_file_ctes(_CSV_LINES, _TSV_LINES)},
json_lines AS (
    SELECT file_name,
           CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS object
    FROM landing_lines
    WHERE lower(file_name) LIKE '%.json' AND {trimmed("line_text")} IS NOT NULL),
json_ids AS (
    SELECT file_name, [json_extract_string(object, '/' || k) FOR k IN json_keys(object)
                       IF {strip_whitespace("k")} = 'order_id'][1] AS id
    FROM json_lines),
ids AS (
    SELECT file_name, {_field("'order_id'")} AS id FROM records
    UNION ALL SELECT file_name, {trimmed("id")} FROM json_ids),
files AS (
    SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
           max(landed_at) AS landed_at,
           CASE WHEN lower(file_name) LIKE '%.csv' THEN 'csv'
                WHEN lower(file_name) LIKE '%.tsv' THEN 'tsv'
                WHEN file_name IN (SELECT file_name FROM json_lines WHERE object IS NULL)
                THEN 'json'
                WHEN lower(file_name) LIKE '%.json' THEN 'json_lines'
                WHEN lower(file_name) LIKE '%.txt' THEN 'text' ELSE 'bytes' END AS file_format
    FROM landing_lines GROUP BY file_name)
SELECT file_name, file_format, size_bytes, landed_at,
       if(tabular, coalesce(found, 0), 1) AS records,
       if(tabular, coalesce(orders, 0), 0) AS distinct_orders
FROM (SELECT *, file_format IN ('csv', 'tsv', 'json_lines') AS tabular FROM files) LEFT JOIN (
    SELECT file_name, count(*) AS found, count(DISTINCT id) AS orders FROM ids GROUP BY file_name
) USING (file_name)
"""


def _parse_feed_timestamp(text: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}({_TIME_PATTERN}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
          AND {text} NOT LIKE '0000%'
         THEN try({text}[:19]::TIMESTAMP) - to_minutes(
             CASE WHEN len({text}) = 25
                  THEN ({text}[20] || '1')::INT * ({text}[21:22]::INT * 60 + {text}[24:25]::INT)
                  ELSE 0 END)
    END AS {text}"""


_PARSED_FEED = f"""(
    SELECT * REPLACE ({comma_join(map(_parse_feed_timestamp, ORDER_TIMESTAMPS))})
    FROM (SELECT message_id, exported_at,
                 {comma_join(f"{trimmed(name)} AS {name}" for name in ORDERS.columns)}
          FROM order_feed))"""

STAGED_ORDER_FEED = f"""
SELECT {_ORDER_COLUMNS}, count(*) AS copies FROM {_PARSED_FEED}
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

LATEST_ORDER_VERSIONS = f"""
SELECT {_ORDER_COLUMNS}, message_id, exported_at FROM {_PARSED_FEED} WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, message_id DESC) = 1
"""

MERGED_ORDERS = f"""
WITH winners AS (SELECT {_ORDER_COLUMNS} FROM ({LATEST_ORDER_VERSIONS})),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM shop_orders)
SELECT *, if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shop_orders ANTI JOIN changed USING (order_id)
"""

_DEDUPLICATED_SELLER_EXTRACTS = f"""(
    SELECT * FROM {staged(SELLER_EXTRACTS)}
    QUALIFY row_number() OVER (
        PARTITION BY seller_id, extracted_at ORDER BY seller_city, seller_state) = 1)"""

FIRST_SELLER_VERSIONS = f"""
SELECT row_number() OVER (ORDER BY extracted_at, seller_id) AS seller_key,
       seller_id, seller_city, seller_state, extracted_at AS first_seen, true AS is_current
FROM (SELECT * FROM {_DEDUPLICATED_SELLER_EXTRACTS}
      QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY seller_id))
"""

SELLER_VERSIONS = f"""
WITH changes AS (
    SELECT * FROM {_DEDUPLICATED_SELLER_EXTRACTS}
    QUALIFY [seller_city, seller_state] IS DISTINCT FROM
        lag([seller_city, seller_state]) OVER (PARTITION BY seller_id ORDER BY extracted_at))
SELECT seller_id, (row_number() OVER timeline)::INT AS version_no, seller_city, seller_state,
       extracted_at AS valid_from, lead(extracted_at) OVER timeline AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY seller_id ORDER BY extracted_at)
"""
