import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import queries, tokenizing
from orderloom.llm.token_codec import decode_numbers, encode_numbers
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.tokenizing import TextEncoder
from tests.llm.texts import make_documents, random_text
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85 　.,!'<|>$19aJZéÉßİΣ中क̸़̌́\x00×😀",
    *("'s", "'LL", "word", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def expected_token_layout(tokenizer, rows):
    """Yield each row's ID, offset, token count and packed token IDs using the tokenizer directly."""
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


def encode_texts(encoder, texts):
    blocks = encoder.encode(pa.array(texts, pa.string()))
    return [
        list(token_ids)
        for ids, counts in blocks
        for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_codec_round_trip(numbers):
    encoded = encode_numbers(np.array(numbers, np.uint32))
    assert decode_numbers(encoded, len(numbers)).tolist() == numbers


def test_codec_writes_control_bytes_first_and_rejects_truncated_block():
    encoded = encode_numbers(np.array([1, 256, 65_536, 2**24]))
    assert encoded == bytes([0b11_10_01_00, 1, 0, 1, 0, 0, 1, 0, 0, 0, 1])
    with pytest.raises(ValueError, match="control bytes"):
        decode_numbers(encoded[:-1], 4)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoding_by_word_equals_encoding_whole_texts(tokenizer, encoder, texts):
    assert encoder.by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(encoder, texts) == expected


def test_word_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    small_cache_encoder = TextEncoder(tokenizer.to_str())
    for seed in range(12):
        texts = [
            f"{random_text(0, 10)}, {random_text(seed % 5, 40)}!",
            "",
            random_text(seed, 30).title(),
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_texts(small_cache_encoder, texts) == expected


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    byte_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoder = TextEncoder(byte_tokenizer.to_str())
    text = "Two  spaces,\nand a line"
    assert not encoder.by_word
    assert encode_texts(encoder, [text]) == [
        byte_tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_edge_case_documents_round_trip_in_order(spark, tokenizer, tmp_path):
    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(200, 10, -1)]
    rows += [(None, "last"), (-1, None), (0, ""), (5, "b"), (5, "a"), (5, "a")]
    rows += [(7, "The " * 40_000 + random_text(7, 30_000))]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, rows), output_dir, tokenizer_file(), end_id=2
    )
    # Simulate an orphaned block file from a failed task.
    Path(output_dir, "blocks", "0000000000000000-lost.bin").write_bytes(b"\xff")

    stored = [
        (*row[:3], bytes(row[3]))
        for row in read_token_files(spark, output_dir).collect()
    ]
    assert_same_rows(stored, expected_token_layout(tokenizer, rows))
    ranks = sorted(spark.read.parquet(f"{output_dir}/ranks").collect())
    counts = [count for _, _, count in ranks]
    assert ranks[0].token_id == tokenizer.token_to_id("the</w>")
    assert counts == sorted(counts, reverse=True) and sum(counts) == sum(
        row[2] for row in stored
    )
    assert sum(
        file.stat().st_size for file in Path(output_dir).glob("blocks/*")
    ) < 2 * sum(counts)


def test_token_export_job_matches_reference_tokenizer(
    spark, tokenizer, corpus_dir, sample_texts
):
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_token_layout(tokenizer, sample_texts)
    ]
    assert_same_rows(queries.token_export(spark, corpus_dir), expected)
