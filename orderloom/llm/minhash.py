"""Shingling, MinHash signatures, and approximate and exact Jaccard checks for candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from orderloom.llm.batches import to_object_array, lengths_to_offsets

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near-duplicates when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the default banding, the false negative rate is about
    3e-6 at exactly 75% similarity and below 1e-8 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5
    seed: int = 42

    @property
    def hashes(self) -> int:
        """Number of hash values in a signature. Each value is stored as two bytes."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum matching hashes: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return self.hashes * threshold - 5 * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A short text is a single shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        shingle_hashes = word_hashes[: len(words) - width + 1].copy()
        for offset in range(1, width):
            shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
            shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes.sort()
        return shingle_hashes[
            np.concatenate([[True], shingle_hashes[1:] != shingle_hashes[:-1]])
        ]

    def signatures(self, sets: list[np.ndarray]) -> Iterator[bytes]:
        """Yield each set's MinHash signature, using multiply-add-shift universal hashing."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(0, 2**64, (2, self.hashes), np.uint64)
        buffer = np.empty((_SHINGLE_BATCH_SIZE, self.hashes), np.uint64)
        for shingles in sets:
            keys = (shingles >> np.uint64(32))[:, None]
            min_hashes = np.full(self.hashes, 2**64 - 1, np.uint64)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                batch = keys[start : start + _SHINGLE_BATCH_SIZE]
                values = np.multiply(batch, multipliers, out=buffer[: len(batch)])
                values += increments
                np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
            yield (min_hashes >> np.uint64(32)).astype("<u2").tobytes()

    def likely_partners(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (left index, right indices) for similar signatures in different components."""
        left_signatures, right_signatures = (
            np.frombuffer(b"".join(to_object_array(batch["signature"])), "<u2").reshape(
                len(batch), -1
            )
            for batch in (left, right)
        )
        right_components = right["component"].to_numpy()
        min_matches = self.least_agreement
        for row_idx, component in enumerate(left["component"].to_numpy()):
            match_counts = (right_signatures == left_signatures[row_idx]).sum(
                axis=1, dtype=np.uint16
            )
            candidates = np.flatnonzero(
                (match_counts >= min_matches) & (right_components != component)
            )
            if len(candidates):
                yield row_idx, candidates

    def are_similar(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check whether each candidate meets the exact Jaccard threshold against ``shingles``."""
        sizes = np.fromiter(map(len, candidates), np.int64)
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )
