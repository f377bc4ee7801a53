"""Exact substring deduplication with a sharded suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer, the
smallest hash of the byte n-grams it contains, so identical windows have the same anchor. Adjacent
windows usually share an anchor and are shuffled together as one *segment* (the ``pieces`` column).

Segments are partitioned into shards by anchor, which splits the corpus's suffix array into ranges
with no duplicates between them. Each shard is sorted with the difference-cover algorithm, and
adjacent suffixes are compared. Hashes only partition the suffixes; equality is checked on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import batches as arrays
from orderloom.llm.corpus import stored, text_or_empty
from orderloom.llm.suffix_array import find_adjacent_matches, build_suffix_array
from orderloom.operators.ordering import top_k_per_group
from orderloom.operators.skew import lookup_join
from orderloom.workspace import materialize

# An anchor whose segments total more bytes than this is a hot key and is salted across shards.
SHARD_BYTES = 1 << 19
# Approximate block size for hashing and sorting, chosen to fit in the CPU cache.
_BLOCK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DOCUMENT_KEY = ["id", "variant"]
_SEGMENTS_SCHEMA = (
    "id long, variant int, digest binary, "
    "pieces array<struct<anchor long, start int, size int, periodic boolean>>"
)
_MATCHES_SCHEMA = "id long, variant int, start int, size int, window binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, "
    "kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap but never
    cross document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``,
    ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes. A span boundary can split
    a UTF-8 character; use ``make_valid_utf8`` to convert the bytes back to text.

    Null text is treated as empty, and long texts are not truncated. A null ``doc_id`` sorts last.
    Different texts with the same id are ordered by hash; rows with the same id and text count as
    one document and get the same result. Other columns are ignored. Empty input returns an empty
    result.
    """
    if length < 8:
        raise ValueError("A repeat must be at least 8 bytes long")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.hash(text_or_empty()).alias("variant"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    duplicate_ranges = _find_duplicate_ranges(texts.drop("doc_id"), length, shard_bytes)
    with_ranges = texts.join(duplicate_ranges, _DOCUMENT_KEY, "left").select(
        "doc_id",
        "bytes",
        F.coalesce("starts", F.array(F.lit(0))).alias("starts"),
        F.coalesce(
            "sizes",
            F.array(
                F.when(F.length("bytes") >= length, F.length("bytes")).otherwise(0)
            ),
        ).alias("sizes"),
    )
    return with_ranges.mapInArrow(_remove_ranges, _RESULT_SCHEMA)


@stored
def _find_duplicate_ranges(
    texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the byte ranges to remove from the first copy of each text, omitting later copies."""
    candidates = _find_candidate_segments(texts, length, shard_bytes)
    segments = (
        texts.join(candidates.filter(F.size("pieces") > 0), _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, "bytes", F.inline("pieces"))
        .withColumn("bytes", F.substring("bytes", F.col("start") + 1, F.col("size")))
        .drop("size")
    )
    matches = materialize(
        segments.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_search_shards, length=length), _MATCHES_SCHEMA)
    )
    # For salted anchors, a window's first occurrence in one shard may have an earlier copy in another.
    window_spec = Window.partitionBy("window").orderBy(*_DOCUMENT_KEY, "start")
    cross_shard_matches = (
        matches.filter(F.col("window").isNotNull())
        .withColumn("place", F.row_number().over(window_spec))
        .filter(F.col("place") > 1)
    )
    columns = [*_DOCUMENT_KEY, "start", "size"]
    return (
        matches.filter(F.col("window").isNull())
        .select(columns)
        .union(cross_shard_matches.select(columns))
        .unionByName(candidates.select(_DOCUMENT_KEY), allowMissingColumns=True)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list("size").alias("sizes"),
        )
    )


@stored
def _find_candidate_segments(
    texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """For the first copy of each text, return the segments whose anchor occurs more than once."""
    with_digest = texts.withColumn("digest", F.unhex(F.sha2("bytes", 256)))
    segmented = with_digest.mapInArrow(
        partial(_segment_by_anchor, length=length), _SEGMENTS_SCHEMA
    )
    deduped = materialize(
        top_k_per_group(segmented, "digest", ["id"], 1).drop("digest", "place")
    )
    segments = deduped.select(*_DOCUMENT_KEY, F.inline("pieces"))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum("size").alias("bytes"),
            F.sum(1 + F.col("periodic").cast("int")).alias("seen"),
        )
        .filter(F.col("seen") > 1)
        .select("anchor", F.ceil(F.col("bytes") / shard_bytes).alias("shards"))
    )
    salt = F.pmod(F.xxhash64(*_DOCUMENT_KEY, "start"), "shards")
    segment = F.struct(
        F.xxhash64("anchor", salt).alias("shard"),
        (F.col("shards") > 1).alias("crowded"),
        "start",
        "size",
    )
    return (
        lookup_join(segments, shared_anchors, "anchor", "inner", ["id", "start"])
        .select(*_DOCUMENT_KEY, segment.alias("piece"))
        .unionByName(deduped.select(_DOCUMENT_KEY), allowMissingColumns=True)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_list("piece").alias("pieces"))
    )


def _segment_by_anchor(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.to_flat_buffer(batch["bytes"])
        window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        starts, anchors, periodic = _find_anchor_runs(
            data, np.union1d(offsets, window_ends), length
        )
        sizes = np.diff(starts, append=len(data) - length + 1) + length - 1
        row = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[row]
        fields = {
            "anchor": anchors.view(np.int64),
            "start": (starts - offsets[row]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "periodic": periodic,
        }
        segments = pa.record_batch(fields).filter(in_bounds).to_struct_array()
        bounds = np.searchsorted(row[in_bounds], np.arange(len(batch) + 1))
        yield batch.select([*_DOCUMENT_KEY, "digest"]).append_column(
            "pieces", pa.ListArray.from_arrays(bounds, segments)
        )


def _find_anchor_runs(
    data: np.ndarray, split_points: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return the start and anchor of each run of windows, and whether the anchor recurs in it."""
    runs = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
    for offset in range(0, len(data) - length + 1, _BLOCK_BYTES):
        anchors, last_hashes = _window_minima(
            data[offset : offset + _BLOCK_BYTES + length - 1], length
        )
        is_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        low, high = np.searchsorted(split_points, [offset, offset + len(anchors)])
        is_start[split_points[low:high] - offset] = True
        starts = np.flatnonzero(is_start)
        periodic = np.logical_or.reduceat((last_hashes == anchors) & ~is_start, starts)
        runs.append((starts + offset, anchors[starts], periodic))
    return [np.concatenate(column) for column in zip(*runs)]


def _window_minima(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum and last n-gram hash, with n at most ``max(8, length // 3)``."""
    hashes = arrays.sliding_int_view(data, 8) * _HASH_MULTIPLIER
    ngram_len = 8
    while 2 * ngram_len <= length // 3:
        head = hashes[:-ngram_len]
        hashes = (
            (head ^ (head >> np.uint64(ngram_len + 21))) + hashes[ngram_len:]
        ) * _HASH_MULTIPLIER
        ngram_len *= 2
    width = length - ngram_len + 1
    minima, covered = hashes, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima, hashes[width - 1 :]


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges within each shard, plus the unmatched windows of salted anchors."""
    for batch in arrays.rebatch_by_key(batches, "shard"):
        positions = np.array(
            [batch[name].to_numpy() for name in ("start", "variant", "id")]
        )
        by_position = np.lexsort(positions)
        encoded = batch["bytes"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        data, offsets = arrays.to_flat_buffer(encoded.dictionary)
        sizes = np.diff(offsets)

        # Identical segments have identical suffixes, so only the first occurrence is sorted.
        ranks = np.unique(codes[by_position], return_index=True)[1]
        earliest = by_position[ranks]
        duplicate_rows = np.flatnonzero(
            (positions != positions[:, earliest[codes]]).any(axis=0)
        )
        yield _build_match_batch(batch, duplicate_rows, 0, sizes[codes[duplicate_rows]])

        shards = batch["shard"].to_numpy()[np.unique(codes, return_index=True)[1]]
        windows = arrays.ranges(offsets[:-1], sizes - length + 1)
        window_to_segment = np.repeat(np.arange(len(sizes)), sizes - length + 1)
        precedence = np.full(len(data), -1)
        precedence[windows] = ranks[window_to_segment] * len(data) + windows
        is_duplicate = _mark_duplicate_windows(
            data, precedence, offsets[arrays.run_bounds(shards)], length
        )

        hits = np.flatnonzero(is_duplicate)
        bounds = arrays.run_bounds(hits - np.arange(len(hits)))
        starts = hits[bounds[:-1]]
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        match_sizes = np.diff(bounds) + length - 1
        yield _build_match_batch(
            batch, earliest[segment_idx], starts - offsets[segment_idx], match_sizes
        )

        is_salted = batch["crowded"].to_numpy(zero_copy_only=False)[earliest]
        unmatched = np.flatnonzero(
            is_salted[window_to_segment] & ~is_duplicate[windows]
        )
        for chunk in np.split(
            unmatched, range(_BLOCK_BYTES, len(unmatched), _BLOCK_BYTES)
        ):
            starts = windows[chunk]
            segment_idx = window_to_segment[chunk]
            content = np.lib.stride_tricks.sliding_window_view(data, length)[
                starts
            ].ravel()
            strings = arrays.to_binary_array(
                content, np.arange(len(chunk) + 1) * length
            )
            yield _build_match_batch(
                batch,
                earliest[segment_idx],
                starts - offsets[segment_idx],
                length,
                strings,
            )


def _mark_duplicate_windows(
    data: np.ndarray, precedence: np.ndarray, shard_offsets: np.ndarray, length: int
) -> np.ndarray:
    """Flag windows that duplicate one with a smaller ``precedence`` (-1 where no window starts)."""
    is_duplicate = np.zeros(len(data), bool)
    for start, end in arrays.iter_block_ranges(shard_offsets, _BLOCK_BYTES):
        low = shard_offsets[start]
        high = shard_offsets[end]
        suffixes = low + build_suffix_array(data[low:high], length)
        suffixes = suffixes.compress(precedence[suffixes] >= 0)
        matches = find_adjacent_matches(data, suffixes, length)
        bounds = arrays.run_bounds(matches - np.arange(len(matches)))
        sizes = np.diff(bounds) + 1
        members = suffixes[arrays.ranges(matches[bounds[:-1]], sizes)]
        earliest = np.minimum.reduceat(
            precedence[members], arrays.lengths_to_offsets(sizes)[:-1]
        )
        is_duplicate[members] = precedence[members] > np.repeat(earliest, sizes)
    return is_duplicate


def _build_match_batch(
    segments: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray | int,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": segments["id"].take(rows),
            "variant": segments["variant"].take(rows),
            "start": (segments["start"].to_numpy()[rows] + offsets).astype(np.int32),
            "size": np.full(len(rows), sizes, np.int32),
            "window": pa.nulls(len(rows), pa.binary()) if windows is None else windows,
        }
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.iter_block_ranges(
            arrays.to_flat_buffer(batch["bytes"])[1], 1 << 22
        ):
            yield _remove_ranges_from_batch(batch[start:end])


def _remove_ranges_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = arrays.to_flat_buffer(batch["bytes"])
    sizes = batch["sizes"].flatten().to_numpy()
    row = np.repeat(np.arange(len(batch)), batch["sizes"].value_lengths().to_numpy())
    # Leave a one-position gap between documents so that their spans are not merged.
    doc_starts = offsets + np.arange(len(offsets))
    starts = (doc_starts[row] + batch["starts"].flatten().to_numpy())[sizes > 0]
    starts, ends = np.sort(starts), np.sort(starts + sizes[sizes > 0])
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    row = np.searchsorted(doc_starts, starts, "right") - 1

    boundaries = np.column_stack([starts - row, ends - row]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_bounds = np.searchsorted(row, np.arange(len(batch) + 1))
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_bounds]
    spans = pa.record_batch(
        {"start": starts - doc_starts[row], "end": ends - doc_starts[row]}
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(span_bounds, spans.to_struct_array()),
            "kept": arrays.to_binary_array(kept_bytes, offsets - cumulative_removed),
        }
    )
