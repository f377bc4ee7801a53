"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm import batches as arrays

# When the word cache exceeds this size, the encoder evicts the least frequently used half.
MAX_REMEMBERED_WORDS = 450_000

_BLOCK_BYTES = 1 << 20
_WORD_BATCH_SIZE = 200
_TRAILING_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE_TEXT = " The  CAT's\tcafé, (über-Maß)...\n\nIt's 12.5%; x'd ÉTÉ!? 中文 end "

# The concatenated token ids of several texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Some tokenizers ignore case and whitespace and split trailing punctuation from words. For
    those, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._counts, self._uses = np.empty((2, 0), np.int64)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.by_word = False
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            [(probe_ids, _)] = self._encode_by_word([pa.array([_PROBE_TEXT])])
            self.by_word = np.array_equal(
                probe_ids, self._encode_each(pa.array([_PROBE_TEXT]))[0]
            )

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """Encode ``texts`` in order, one block at a time. The input must not contain nulls."""
        offsets = arrays.to_flat_buffer(texts)[1]
        blocks = [
            texts[start:stop]
            for start, stop in arrays.iter_block_ranges(offsets, _BLOCK_BYTES)
        ]
        if self.by_word and blocks:
            return self._encode_by_word(blocks)
        return map(self._encode_each, blocks)

    def _forget_rare_words(self) -> None:
        top_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: MAX_REMEMBERED_WORDS // 2]
        )
        counts = self._counts[top_indices]
        self._ids = self._ids[
            arrays.ranges(arrays.lengths_to_offsets(self._counts)[top_indices], counts)
        ]
        # Decay the usage counts so that recent words can displace older ones.
        self._uses = self._uses[top_indices] // 2
        self._words, self._counts = self._words.take(top_indices), counts

    def _encode_each(self, texts: pa.Array) -> EncodedBatch:
        ids_per_text = [
            encoding.ids
            for batch in batched(arrays.to_object_array(texts), _WORD_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        counts = np.fromiter(map(len, ids_per_text), np.int64)
        return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), counts

    def _encode_by_word(self, blocks: list[pa.Array]) -> Iterator[EncodedBatch]:
        split_blocks = [_split_words(texts) for texts in blocks]
        cache_indices = self._look_up(
            pa.concat_arrays([parts for parts, _, _ in split_blocks])
        )
        # The lookup builds large hash tables; release their memory so idle workers don't retain it.
        pa.default_memory_pool().release_unused()
        cache_offsets = arrays.lengths_to_offsets(self._counts)
        cursor = 0
        for parts, word_indices, text_offsets in split_blocks:
            entries = cache_indices[cursor : cursor + len(parts)]
            cursor += len(parts)
            word_token_ids = self._ids[
                arrays.ranges(cache_offsets[entries], self._counts[entries])
            ]
            word_offsets = arrays.lengths_to_offsets(self._counts[entries])[::2]
            counts = np.diff(word_offsets)[word_indices]
            ids = word_token_ids[arrays.ranges(word_offsets[word_indices], counts)]
            yield ids, np.diff(arrays.lengths_to_offsets(counts)[text_offsets])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget_rare_words()
        n_cached = len(self._words)
        encoded = words.dictionary_encode()
        positions = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[positions[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        new_words = encoded.dictionary.take(misses)
        is_alpha = pc.utf8_is_alpha(new_words).to_numpy(zero_copy_only=False)
        alpha_words = new_words.filter(is_alpha)
        other_words = new_words.filter(~is_alpha)
        parts = [
            (self._ids, self._counts),
            *self._encode_plain(alpha_words),
            self._encode_each(other_words),
        ]
        self._ids, self._counts = (np.concatenate(column) for column in zip(*parts))
        self._words = pa.concat_arrays([self._words, alpha_words, other_words])
        self._uses = np.append(self._uses, np.ones(len(new_words), np.int64))
        cache_indices[misses[np.argsort(~is_alpha, kind="stable")]] = np.arange(
            n_cached, len(self._words)
        )
        return cache_indices[encoded.indices.to_numpy()]

    def _encode_plain(self, words: pa.Array) -> Iterator[EncodedBatch]:
        """Encode each batch of words as one text, then split after each end-of-word token."""
        for batch in batched(arrays.to_object_array(words), _WORD_BATCH_SIZE):
            text = " ".join(batch)
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(batch):
                yield ids, np.diff(word_ends, prepend=0)
            else:
                yield self._encode_each(pa.array(batch))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return two parts per distinct word, the texts as word indices, and the text offsets.

    The parts are a word's letters, with ASCII lowercased, and its trailing punctuation. Words
    that don't match this pattern are not split. Neither are words whose last letter is outside
    Latin-1, since normalising such a letter can add a mark that merges with the punctuation.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    stripped = pc.ascii_rtrim(encoded.dictionary, _TRAILING_PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stripped)
    words = pc.if_else(is_alpha, pc.ascii_lower(encoded.dictionary), encoded.dictionary)
    data, offsets = arrays.to_flat_buffer(words)

    alpha_indices = np.flatnonzero(is_alpha.to_numpy(zero_copy_only=False))
    ends = offsets[alpha_indices] + pc.binary_length(stripped).to_numpy()[alpha_indices]
    is_latin = (data[ends - 1] < 0x80) | (data[np.maximum(ends - 2, 0)] == 0xC3)
    part_offsets = np.repeat(offsets, 2)[1:]
    part_offsets[2 * alpha_indices[is_latin] + 1] = ends[is_latin]
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return parts, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
