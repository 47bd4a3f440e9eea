"""Vectorised hashes of words and of runs of consecutive words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

CHUNK_BYTES = 8_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes_of(words: list[bytes]) -> np.ndarray:
    array = np.empty(len(words), object)
    array[:] = words
    return pd.util.hash_array(array, categorize=False) if words else np.zeros(0, np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, one after the other, and where each text starts.

    Words are what ASCII white space separates. The second array has one entry
    more than there are texts.
    """
    words: list[bytes] = []
    starts = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words += text.encode("utf-8", "replace").split()
        starts[i + 1] = len(words)
    return hashes_of(words), starts


def window_hashes(words: np.ndarray, at: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hashes of the ``size`` consecutive words from each position in ``at``."""
    out = np.full(len(at), seed, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + (words[at + k] ^ np.uint64(seed))
    return mix(out)


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column so that a piece holds about ``most`` bytes, or one row."""
    for batch in batches:
        sizes = np.array([len(t) if t is not None else 0 for t in map(pa.StringScalar.as_buffer, batch["text"])]
                         if batch.num_rows else [], np.int64)
        groups = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
