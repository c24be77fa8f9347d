"""Small Arrow and NumPy helpers for the work inside one task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about `size` bytes in its non-null `text`."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in pairwise(run_bounds((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values starts, followed by the number of values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def list_array(lengths: Iterable[int], values: np.ndarray) -> pa.ListArray:
    """Consecutive lists of the given lengths, cut from `values`."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists, one after the other."""
    return pc.list_flatten(lists).to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the output function of SplitMix64."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For links `left[i] - right[i]`: every linked id, and the least id connected to it.

    These pairs connect exactly what the links connect, in one row per id.
    """
    ids, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    roots = np.arange(len(ids))
    while ends.size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        ends = roots[ends]
        ends = ends[:, ends[0] != ends[1]]
    return ids, ids[roots]
