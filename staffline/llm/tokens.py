"""Token ids of texts, from the files of the tokenizers library.

Natural text repeats its words, and a tokenizer that splits at spaces treats each stretch between
two spaces by itself. :class:`TextEncoder` therefore asks the tokenizer about each distinct stretch
once per batch and remembers the answers, which gives the same ids as encoding whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space after other white space belongs to that run, so such texts are not cut.
_UNSAFE = r"[\s\x00\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] |\x00"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizer's folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes columns of texts; keeps at most ``remember`` stretches between batches."""

    def __init__(self, path: str, remember: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text and all ids in one flat array; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        unsafe = pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False)
        if not unsafe.any():
            return self._by_stretch(texts)
        counts = np.zeros(len(texts), np.int64)
        parts: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        safe = np.flatnonzero(~unsafe)
        counts[safe], ids = self._by_stretch(texts.take(pa.array(safe)))
        ends = np.cumsum(counts[safe])
        for row, end in zip(safe.tolist(), ends.tolist()):
            parts[row] = ids[end - counts[row] : end]
        for row in np.flatnonzero(unsafe).tolist():
            whole = self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False)
            parts[row] = np.array(whole.ids, np.uint32)
            counts[row] = len(parts[row])
        return counts, np.concatenate(parts)

    def _by_stretch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        lists = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary
        if len(self.known) > self.remember:
            self._forget()
        place = pc.index_in(distinct, value_set=self.known)
        new = distinct.filter(place.is_null())
        if len(new):
            first = len(self.known)
            self._learn(new)
            place = place.to_numpy(zero_copy_only=False).copy()
            place[np.isnan(place)] = np.arange(first, first + len(new))
        else:
            place = place.to_numpy(zero_copy_only=False)
        starts = np.cumsum(self.lengths) - self.lengths
        row = place.astype(np.int64)[coded.indices.to_numpy()]
        lengths = self.lengths[row]
        ends = np.cumsum(lengths)
        total = int(ends[-1])
        ids = self.pool[np.arange(total) + np.repeat(starts[row] - (ends - lengths), lengths)]
        bounds = np.concatenate(([0], ends))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return np.diff(bounds), ids

    def _learn(self, new: pa.Array) -> None:
        found = self.tokenizer.encode_batch([new.to_pylist()], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(found.ids, np.uint32)
        owner = np.array(found.word_ids, np.int64) if len(ids) else np.zeros(0, np.int64)
        self.known = pa.concat_arrays([self.known, new])
        self.lengths = np.concatenate([self.lengths, np.bincount(owner, minlength=len(new))])
        self.pool = np.concatenate([self.pool, ids])


@lru_cache(maxsize=1)
def encoder(path: str, remember: int = 2_000_000) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(path, remember)


def with_end(counts: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with an end id after each."""
    return counts + 1, np.insert(ids, np.cumsum(counts), end_id)
