"""Words of whole Arrow columns of text: runs of anything but ASCII white space."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The words of a text, as a pattern for engines that take one.
WORD = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text, and all words in one flat array. A null text has none."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    flat = lists.flatten()
    counts = np.diff(lists.offsets.to_numpy())
    empty = pc.equal(pc.binary_length(flat), 0)
    if pc.any(empty).as_py():
        full = ~empty.to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(full)))
        bounds = np.concatenate(([0], np.cumsum(counts)))
        counts = np.diff(ends[bounds])
        flat = flat.filter(pa.array(full))
    return counts, flat


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each group begins in a flat array, with the total at the end."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20):
    """Cut a batch into runs of rows of about ``most`` bytes of text; one longer text stays whole.

    Memory held in reserve goes back after each run, as several workers share a machine.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)
        release_memory()
