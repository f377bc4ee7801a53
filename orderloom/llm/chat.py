"""Format conversations for training, with round-trip validation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.chat_template import ChatTemplate, Turn
from orderloom.llm.corpus import (
    materialize_and_count,
    broadcast_or_salted_join,
    stored,
    text_or_empty,
)
from orderloom.operators.ordering import add_row_numbers
from orderloom.workspace import materialize

# Conversations that exceed these turn or character limits are rendered in multiple parts.
MAX_PART_TURNS = 512
MAX_PART_CHARS = 1 << 22

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("section", pa.int64()),
        ("part", pa.int64()),
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(_SPAN_TYPE)),
        ("n_turns", pa.int64()),
        ("n_escaped", pa.int64()),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
_MAX_BATCH_ROWS = 1000


@stored
def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Render rows with ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Each output row has the ``formatted`` text, ``loss_spans`` (code point offsets of the text from
    ``trained_roles``), ``n_turns`` and ``n_escaped``. A conversation normally produces one row.
    Very long ones are partitioned by ``section`` (up to ``part_turns`` consecutive turns) and split
    at turn boundaries into ``part`` 0, 1 and so on. Each part can be parsed independently, and
    text is never truncated.

    A null text or role is treated as empty, and a role without markers is rendered by name. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    render = partial(_render_batches, template=template, roles=trained_roles)
    return (
        _assign_sections(normalized_df, part_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "section", "role", "text")
        .mapInArrow(render, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for comparison with the source data.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each newline-terminated
    role and text; ``loss_chars`` and ``loss_sha256`` over the unescaped text in the loss spans; and
    ``formatted_chars``. Hashing is order-dependent, so all parts of a conversation are streamed
    sequentially through a single task.
    """
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .select("conv_id", "formatted", "loss_spans")
        .mapInArrow(
            partial(_digest_batches, template=template),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
    )


def _assign_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``section`` column that splits conversations into chunks of up to ``max_turns`` turns.

    Long conversations are split by row numbers assigned over sorted ranges, so duplicate,
    non-contiguous and null turn numbers are all handled.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.withColumn("key", F.struct("conv_id"))
    long_convs, n_long = materialize_and_count(
        keyed_df.groupBy("key").count().where(F.col("count") > max_turns)
    )
    default_section = F.lit(0).cast("long").alias("section")
    if not n_long:
        return turns.select("*", default_section)
    joined_df = broadcast_or_salted_join(
        keyed_df, long_convs, "key", spread_by="turn", how="left"
    )
    # Duplicate rows are interchangeable; the source partition id lets them split across ranges.
    long_conv_turns = joined_df.where("count IS NOT NULL").withColumn(
        "origin", F.spark_partition_id()
    )
    numbered_df = add_row_numbers(long_conv_turns, [*turns.columns, "origin"], "place")
    conv_starts = materialize(
        numbered_df.groupBy("key").agg(F.min("place").alias("start"))
    )
    section = F.expr(f"(place - start) div {max_turns}").alias("section")
    sectioned_df = broadcast_or_salted_join(
        numbered_df, conv_starts, "key", spread_by="place"
    ).select(*turns.columns, section)
    return (
        joined_df.where("count IS NULL")
        .select(*turns.columns, default_section)
        .union(sectioned_df)
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, n_chars = [], 0
    for record in records:
        pending.append(record)
        n_chars += len(record.get("formatted", ""))
        if len(pending) >= _MAX_BATCH_ROWS or n_chars >= MAX_PART_CHARS:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(pending, schema)


def _split_into_parts(turns: Iterable[Turn]) -> Iterator[list[Turn]]:
    part, n_chars = [], 0
    for turn in turns:
        if n_chars >= MAX_PART_CHARS:
            yield part
            part, n_chars = [], 0
        part.append(turn)
        n_chars += len(turn.text)
    yield part


def _render_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, roles: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def iter_examples() -> Iterator[dict]:
        for (conv_id, section), rows in groupby(
            _iter_records(batches), lambda row: row[:2]
        ):
            for part, turns in enumerate(
                _split_into_parts(Turn(*row[2:]) for row in rows)
            ):
                formatted, spans, n_escaped = template.render_checked(turns)
                loss_spans = [
                    span for span, turn in zip(spans, turns) if turn.role in roles
                ]
                values = (
                    conv_id,
                    section,
                    part,
                    formatted,
                    loss_spans,
                    len(turns),
                    n_escaped,
                )
                yield dict(zip(_FORMATTED_SCHEMA.names, values))

    return _to_record_batches(iter_examples(), _FORMATTED_SCHEMA)


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for conv_id, parts in groupby(_iter_records(batches), lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, formatted, loss_spans in parts:
                formatted_chars += len(formatted)
                for turn, _, _ in template.parse(formatted):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in loss_spans:
                    loss_text = template.unescape(
                        formatted[span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield dict(zip(_DIGEST_SCHEMA.names, values))

    return _to_record_batches(iter_digests(), _DIGEST_SCHEMA)
