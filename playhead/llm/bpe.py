"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.llm.arrays import list_array, slice_text_batches
from playhead.llm.documents import select_texts

# Pre-tokenization pattern. BPE merges are applied only within each matched piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where text can be split without changing its pre-tokenization: at the start of
# whitespace, and between a letter and a digit or punctuation mark. Letters are limited to ranges
# that are stable across Unicode versions.
SAFE_BOUNDARY = (
    r"(?<=\P{White_Space})(?=[ \t\r\n])" r"|(?<=[A-Za-zぁ-んァ-ヶ一-龥])(?=[!-@、。，])"
)

SEGMENT_CHARS = 16_384
SLICE_BYTES = 1 << 20
MAX_RANK_FILE_BYTES = 64 << 20


class Tokenizer:
    """BPE tokenizer built from rank file contents: one base64 token and its rank per line."""

    def __init__(self, rank_data: bytes, segment_chars: int = SEGMENT_CHARS):
        entries = filter(None, map(bytes.split, rank_data.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._segment_chars = segment_chars
        self._encoding = self._with_pattern(SPLIT_PATTERN)

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text to token ids, treating special tokens as ordinary text."""
        chunks = [
            self._encode_segment(segment)
            for segment in split_text(text, self._segment_chars)
        ]
        return np.concatenate(chunks).view(np.int32)

    def decode(self, token_ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may start or end in the middle of a character."""
        return self._encoding.decode_bytes(token_ids.tolist())

    def _encode_segment(self, segment: str) -> np.ndarray:
        if len(segment) <= 2 * self._segment_chars:
            return self._encoding.encode_to_numpy(segment, disallowed_special=())
        # Pre-tokenize here: a very long run of one character class overflows tiktoken's regex stack.
        pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, segment))
        token_ids = (
            token for piece in pieces for token in self._unsplit.encode_ordinary(piece)
        )
        return np.fromiter(token_ids, np.uint32)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._with_pattern(r"(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_text(text: str, size: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `size` characters."""
    start = 0
    while len(text) - start > size and (
        match := regex.search(SAFE_BOUNDARY, text, pos=start + size)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def encode_documents(
    docs: DataFrame, rank_file: str, decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, plus the decoded bytes if `decoded` is set.

    `rank_file` is read once on the driver and broadcast to the executors. No shuffle is needed.
    Long texts are encoded in segments, which produces the same ids as encoding them whole.

    Null or empty text yields no tokens. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored. Empty input produces empty output.
    """
    load_tokenizer = _broadcast_tokenizer(docs, rank_file)

    def encode_batches(batches):
        tokenizer = None
        for batch in slice_text_batches(batches, SLICE_BYTES):
            tokenizer = tokenizer or load_tokenizer()
            token_ids = [tokenizer.encode(text) for text in batch["text"].to_pylist()]
            token_lists = list_array(map(len, token_ids), np.concatenate(token_ids))
            columns = {"doc_id": batch["doc_id"], "token_ids": token_lists}
            if decoded:
                columns["decoded"] = _decode_token_lists(tokenizer, token_lists)
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if decoded else ""
    )
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode_documents(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the raw bytes as `decoded`.

    `decoded` is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    load_tokenizer = _broadcast_tokenizer(tokens, rank_file)

    def decode_batches(batches):
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer()
            decoded = _decode_token_lists(tokenizer, batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    df = tokens.select(F.col("doc_id").cast("long"), "token_ids")
    return df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def _decode_token_lists(tokenizer: Tokenizer, token_lists: pa.ListArray) -> pa.Array:
    def try_decode(token_ids: pa.Array | None) -> bytes | None:
        if token_ids is None or token_ids.null_count:
            return None
        try:
            return tokenizer.decode(token_ids.to_numpy())
        except (KeyError, OverflowError):
            return None

    return pa.array(
        (try_decode(token_list.values) for token_list in token_lists), pa.binary()
    )


def _broadcast_tokenizer(df: DataFrame, rank_file: str) -> Callable[[], Tokenizer]:
    """Broadcast the rank file and return a factory that builds the tokenizer inside a task."""
    path = Path(rank_file)
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to be a rank file")
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(path.read_bytes())
    return lambda: Tokenizer(broadcast_ranks.value)
