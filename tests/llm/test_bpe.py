"""Tests for byte-level BPE: parity with tiktoken on unsplit text, and lossless round trips."""

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playhead.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
    split_text,
)
from playhead.llm.jobs import RANK_FILE, token_digests
from tests.llm.support import documents, read_input_rows
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"a The ' 's 'll 1 é 語 。 🙂 ! <|endoftext|>".split(),
    *" \n\t\x1c\x85 　",
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def whole(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "all", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def cutting_everywhere(rank_file):
    return Tokenizer(Path(rank_file).read_bytes(), segment_chars=1)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_tiktoken(spark, sample_dir, whole):
    expected = []
    for row in read_input_rows(sample_dir):
        token_ids = whole.encode_ordinary(row["text"])
        digests = sha256(",".join(map(str, token_ids))), sha256(row["text"])
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(token_digests(spark, sample_dir)) == sorted(expected)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_segmentation_preserves_token_ids(whole, cutting_everywhere, text):
    assert cutting_everywhere.encode(text).tolist() == whole.encode_ordinary(text)


def test_splits_long_text_with_or_without_spaces():
    for text in ("word " * 1000, "日本語の文。" * 1000, "aGVsbG8+" * 1000):
        segments = list(split_text(text, 100))
        assert "".join(segments) == text and max(map(len, segments)) < 110


def test_round_trips_edge_case_rows(spark, rank_file):
    long_text = "a" * 300_000 + " " * 1_200_000 + "end"
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "\0é🙂"),
        (3, "\0é🙂"),
        (4, long_text),
    ]
    tokens_df = encode_documents(documents(spark, rows), rank_file)
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert collect_sorted_rows(decode_documents(tokens_df, rank_file)) == expected


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, rank_file, whole):
    token_id_lists = [
        [whole.encode_single_token(b"\xf0")],
        [],
        None,
        [1, None],
        [10**9],
        [-1],
    ]
    tokens_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(token_id_lists)), "token_ids": token_id_lists})
    )
    decoded = [
        raw_bytes
        for _, raw_bytes in collect_sorted_rows(decode_documents(tokens_df, rank_file))
    ]
    assert decoded == [b"\xf0", b"", None, None, None, None]


def test_encode_handles_empty_input(spark, rank_file):
    assert encode_documents(documents(spark, []), rank_file, decoded=True).isEmpty()
