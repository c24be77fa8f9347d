"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playhead.llm.arrays import run_bounds, splitmix64, slice_text_batches

SLICE_BYTES = 4 << 20


def iter_shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the ids and shingle sets of `(doc_id, text)` rows in batches of bounded text size."""
    for batch in slice_text_batches(batches, SLICE_BYTES):
        yield batch["doc_id"].to_numpy(), shingle_sets(batch["text"], width)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields one shingle, and a text with no words yields none.
    """
    parent_rows, word_hashes = _hash_words(texts)
    # Zero-pad each text so that one shorter than `width` still fills a single shingle.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.int64)
    padded[np.arange(len(word_hashes)) + width * parent_rows] = word_hashes
    shingles = np.zeros(len(padded) - width, np.int64)
    for offset in range(width):
        shingles = splitmix64(shingles + padded[offset : offset - width])

    counts = np.bincount(parent_rows, minlength=len(texts))
    starts = np.cumsum(counts + width) - (counts + width)
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    sorted_hashes = (
        np.sort(shingles[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_hashes]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word. Each distinct word is hashed once."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64).view(
        np.int64
    )
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
    return (
        pc.list_parent_indices(tokens).to_numpy()[is_word],
        hashes[token_ids[is_word]],
    )
