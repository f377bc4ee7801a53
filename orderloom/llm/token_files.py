"""Store a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

A token folder contains:

``ranks/``
    Parquet: ``rank``, ``token_id`` and ``count``. Rank 0 is the corpus's most frequent token.
``blocks/*.bin``
    Blocks of ranks encoded with ``token_codec``. File names sort in corpus order.
``index/``
    Parquet, one row per block: its ``file``, ``offset`` and ``n_bytes``, the ``start`` offset of
    its first token in the corpus, and the ``doc_ids`` and ``lengths`` of its documents.

Spark writes the index last. Each task attempt writes uniquely named files, and only files
referenced by the index are read, so executor loss and speculative execution are safe.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm import batches as arrays
from orderloom.llm.corpus import STEP_SETTINGS, text_or_empty
from orderloom.llm.token_codec import decode_numbers, encode_numbers
from orderloom.llm.tokenizing import TextEncoder
from orderloom.session import session_settings
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.listing import resolve_filesystem
from orderloom.workspace import estimate_size_bytes, materialize, temporary_steps

# Target size of the stored input for each tokenization task.
SHARD_BYTES = 32 << 20
# Target token count per block. Blocks are the unit of random access and hold whole documents.
BLOCK_TOKENS = 1 << 16

_ENCODE_BATCH_BYTES = 7 << 20
_TOKENIZED_SCHEMA = "shard int, start long, doc_id long, n_tokens long, ids binary"
_INDEX_SCHEMA = "file string, offset long, n_bytes long, start long, doc_ids array<long>, lengths array<long>"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write a new token folder.

    ``tokenizer_file`` is read once, on the driver. ``folder`` must be accessible to both Spark
    and PyArrow; the write fails if it already contains token files.

    Null and empty texts produce only ``end_id``. Rows are not deduplicated; ties on ``doc_id``
    are ordered by text and null ids sort last. Other columns are ignored. Empty input produces
    an empty index.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_ids - 1)
    shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})
    tokenize = partial(_tokenize, shared=shared, end_id=end_id, id_type=id_type)
    with session_settings(spark, STEP_SETTINGS), temporary_steps(spark):
        tokenized = materialize(
            _sort_documents(docs).mapInArrow(tokenize, _TOKENIZED_SCHEMA)
        )
        rank_of = np.zeros(n_ids, np.uint32)
        ids_by_frequency = _write_ranks(tokenized, folder, n_ids, id_type)
        rank_of[ids_by_frequency] = np.arange(len(ids_by_frequency))

        shard_totals = sorted(tokenized.groupBy("shard").sum("n_tokens").collect())
        offsets = accumulate((total for _, total in shard_totals), initial=0)
        shard_starts = {
            shard: start for (shard, _), start in zip(shard_totals, offsets)
        }
        FileSystem(spark, folder).make_folder(f"{folder}/blocks")
        write_partition = partial(
            _write_files,
            folder=folder,
            rank_of=rank_of,
            id_type=id_type,
            shard_starts=shard_starts,
        )
        tokenized.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` are the original
    tokenizer ids as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    id_of = ranks["token_id"].to_numpy().astype("<u4")
    return spark.read.parquet(f"{folder}/index").mapInArrow(
        partial(_read_blocks, folder=folder, id_of=id_of),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _sort_documents(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards_by_size = min(
        math.ceil(estimate_size_bytes(docs) / SHARD_BYTES), shuffle_partitions
    )
    n_shards = max(shards_by_size, spark.sparkContext.defaultParallelism)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Including a text prefix in the range key spreads a skewed doc_id across partitions.
    partitioned = texts.repartitionByRange(
        n_shards, F.asc_nulls_last("doc_id"), F.left("text", F.lit(32))
    )
    return partitioned.sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")


def _get_worker_encoder(shared: Broadcast) -> TextEncoder:
    """Return the encoder cached in this worker's copy of the broadcast, creating it if needed.

    Workers retain broadcasts between tasks, so the encoder's word cache is reused. The cache
    only affects performance: a new worker produces the same ids.
    """
    if "encoder" not in shared.value:
        # Each task has one core, so tokenizer threads would only add memory overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    shard, start = TaskContext.get().partitionId(), 0
    for batch in arrays.coalesce_batches(batches, _ENCODE_BATCH_BYTES):
        row_offset = 0
        for ids, counts in _get_worker_encoder(shared).encode(batch["text"]):
            terminated_ids = np.insert(ids.astype(id_type), np.cumsum(counts), end_id)
            offsets = arrays.lengths_to_offsets(counts + 1)
            yield pa.record_batch(
                {
                    "shard": np.full(len(counts), shard, np.int32),
                    "start": start + offsets[:-1],
                    "doc_id": batch["doc_id"][row_offset : row_offset + len(counts)],
                    "n_tokens": counts + 1,
                    "ids": arrays.to_binary_array(terminated_ids, offsets),
                }
            )
            row_offset = row_offset + len(counts)
            start = start + offsets[-1]


def _write_ranks(
    tokenized: DataFrame, folder: str, n_ids: int, id_type: np.dtype
) -> np.ndarray:
    """Write the token frequency ranks and return the observed ids, most frequent first."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            ids = arrays.to_flat_buffer(batch["ids"])[0].view(id_type)
            for start in range(0, len(ids), 1 << 20):
                counts += np.bincount(ids[start : start + (1 << 20)], minlength=n_ids)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ranks = (
        tokenized.select("ids")
        .mapInArrow(count_tokens, "token_id long, count long")
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("count", "descending"), ("token_id", "ascending")])
    )
    ranks = ranks.add_column(0, "rank", pa.array(np.arange(len(ranks))))
    tokenized.sparkSession.createDataFrame(ranks).coalesce(1).write.parquet(
        f"{folder}/ranks"
    )
    return ranks["token_id"].to_numpy()


def _iter_contiguous_blocks(
    batches: Iterator[pa.RecordBatch], shard_starts: dict[int, int]
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield ``(run_start, block_start, block)``, where a run is a contiguous span of the corpus."""
    run_start = expected_start = -1
    for batch in filter(len, batches):
        shards, shard_indices = np.unique(
            batch["shard"].to_numpy(), return_inverse=True
        )
        shard_offsets = np.array([shard_starts[shard] for shard in shards])
        starts = batch["start"].to_numpy() + shard_offsets[shard_indices]
        ends = starts + batch["n_tokens"].to_numpy()
        gaps = np.flatnonzero(starts[1:] != ends[:-1]) + 1
        for first, stop in pairwise(
            np.union1d(gaps, arrays.run_bounds(starts // BLOCK_TOKENS))
        ):
            if starts[first] != expected_start:
                run_start = int(starts[first])
            expected_start = ends[stop - 1]
            yield run_start, int(starts[first]), batch[first:stop]


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    rank_of: np.ndarray,
    id_type: np.dtype,
    shard_starts: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    for run_start, blocks in groupby(
        _iter_contiguous_blocks(batches, shard_starts), lambda b: b[0]
    ):
        file_name = f"{run_start:016d}-{uuid.uuid4().hex[:8]}.bin"
        with fs.open_output_stream(f"{root}/blocks/{file_name}") as file:
            for _, start, block in blocks:
                ids = arrays.to_flat_buffer(block["ids"])[0].view(id_type)
                encoded = encode_numbers(rank_of.take(ids))
                index_entry = {
                    "file": [file_name],
                    "offset": [file.tell()],
                    "n_bytes": [len(encoded)],
                    "start": [start],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        [0, len(block)], block["n_tokens"]
                    ),
                }
                file.write(encoded)
                yield pa.record_batch(index_entry)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, id_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, blocks in groupby(index_entries, lambda entry: entry["file"]):
        with fs.open_input_file(f"{root}/blocks/{file_name}") as file:
            for block in blocks:
                offsets = arrays.lengths_to_offsets(block["lengths"])
                ranks = decode_numbers(
                    file.read_at(block["n_bytes"], block["offset"]), offsets[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": block["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": arrays.to_binary_array(id_of.take(ranks), offsets),
                    }
                )
