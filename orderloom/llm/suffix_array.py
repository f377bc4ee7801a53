"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

from orderloom.llm.batches import sliding_int_view


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``symbols`` in lexicographic order.

    Suffixes that share their first ``depth`` symbols are adjacent but in unspecified order. This
    limits the recursion to log3(depth) levels, even for highly repetitive text.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    np.add(symbols, 1, out=text[:size], dtype=np.int64)
    alphabet_size = int(text.max()) + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, size + 2) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The mod-1 half of the sample ends in padding, so comparisons never cross into the mod-2 half.
    n_mod0 = (size + 2) // 3
    sample = np.concatenate([np.arange(1, 3 * n_mod0, 3), np.arange(2, size, 3)])
    order = _sort_sample((pairs[:-1] * alphabet_size + text[2:])[sample], depth)
    sample = sample[order]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    if sample[0] == size:
        sample, order = sample[1:], order[1:]

    # A shift of one or two positions puts both suffixes in the sample, whose ranks break the tie.
    shift1_keys = text[:size] * (size + 2) + rank[1 : size + 1]
    shift2_keys = pairs[:size] * (size + 2) + rank[2 : size + 2]
    mod0_suffixes = 3 * _fast_argsort(shift1_keys[::3])
    is_mod1 = order < n_mod0
    mod0_ranks = (
        np.arange(n_mod0)
        + _count_before(
            shift1_keys[sample.compress(is_mod1)], shift1_keys[mod0_suffixes]
        )
        + _count_before(
            shift2_keys[sample.compress(~is_mod1)], shift2_keys[mod0_suffixes]
        )
    )
    merged = np.full(size, -1)
    merged[mod0_ranks] = mod0_suffixes
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def find_adjacent_matches(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of suffixes that share a ``length``-byte prefix with the next suffix."""
    words = sliding_int_view(data, 8)
    last_words = words[suffixes + (length - 8)]
    matches = np.flatnonzero(last_words[1:] == last_words[:-1])
    for i in range(0, length - 8, 8):
        matches = matches.compress(
            words[suffixes[matches] + i] == words[suffixes[matches + 1] + i]
        )
    return matches


def _sort_sample(triples: np.ndarray, depth: int) -> np.ndarray:
    """Sort the sampled triples, breaking ties by recursively suffix-sorting their ranks."""
    order = _fast_argsort(triples)
    sorted_triples = triples[order]
    is_new = sorted_triples[1:] != sorted_triples[:-1]
    if depth <= 3 or is_new.all():
        return order
    ranks = np.zeros(len(triples), np.int64)
    ranks[order[1:]] = np.cumsum(is_new)
    return build_suffix_array(ranks, (depth + 2) // 3)


def _count_before(sample_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Count the sample keys that sort before each query key.

    The running maximum keeps keys monotonic when they differ only beyond the sort depth.
    """
    return np.searchsorted(
        np.maximum.accumulate(sample_keys), np.maximum.accumulate(query_keys)
    )


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, using a 3x faster plain sort when key and index pack into one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)
