"""Words of Arrow text columns as integer codes.

Splitting, lower-casing and coding run inside Arrow's own kernels, so Python
code touches each distinct word of a batch once instead of every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of a task holds as words (a single longer text is one step).
STEP_BYTES = 8 << 20


@dataclass
class Words:
    """Words of several texts: text i holds codes[bounds[i]:bounds[i + 1]]."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def column_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with null as the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.string()), "")


def steps(batches: Iterator[pa.RecordBatch], text: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text at most, whole texts each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Bounds and words of each text: runs of characters other than ASCII white space.

    ``lower`` lower-cases A-Z and leaves other letters alone.
    """
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words, bounds = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at an end leaves an empty word
    if not real.all():
        words = words.filter(pa.array(real))
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
    return bounds, words


def code_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of each text as codes into their vocabulary."""
    bounds, words = split_words(texts, lower)
    coded = words.dictionary_encode()
    return Words(bounds, coded.indices.to_numpy(), coded.dictionary)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every (start, length), one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for every i, 0 where it is empty."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
