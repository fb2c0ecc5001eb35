"""Token ids of texts whose tokenizer never joins characters across white space."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.words import spans

#: Words whose ids a task remembers, and their bytes in the compact form; beyond it the memory is emptied and fills again.
REMEMBERED, REMEMBERED_BYTES = 600_000, 16 << 20


class CompactWordIds:
    """Turns words into token ids and asks the tokenizer once per distinct word.

    Made for steps of many words: each step builds a look-up table of all remembered words, which take little memory in between.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.words, self.bounds, self.flat = pa.array([], pa.string()), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def learn(self, vocabulary: pa.Array) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function from codes into ``vocabulary`` to ids: word i has ids[bounds[i]:bounds[i + 1]]."""
        if len(self.words) > REMEMBERED or self.words.nbytes > REMEMBERED_BYTES:
            self.forget()
        at = pc.index_in(vocabulary, value_set=self.words)
        new = at.is_null().to_numpy(zero_copy_only=False)
        at = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        if new.any():
            words = vocabulary.filter(pa.array(new))
            found = self.encode(words.to_numpy(zero_copy_only=False).tolist())
            at[new] = len(self.words) + np.arange(len(found))
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self.words = pa.concat_arrays([self.words, words])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]))])
        starts, lengths, flat = self.bounds[at], np.diff(self.bounds)[at], self.flat

        def ids(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts = lengths[codes]
            return np.concatenate([[0], np.cumsum(counts)]), flat[spans(starts[codes], counts)]

        return ids
