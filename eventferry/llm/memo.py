"""Memoization that runs expensive computations once per distinct word instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from eventferry.llm.arrays import to_list_array, python_values, concat_ranges

_SLOTS = 1 << 21
_POOL = 3 * _SLOTS


class WordCache:
    """Direct-mapped cache of the numeric list that ``compute`` returns for each word, using under 60 MB.

    A dict of a million words would use five times the memory and would not support vectorized
    lookups. Half of a word's 128-bit hash selects its slot and the other half is stored as its key.
    A slot collision evicts the previous entry, and the cache is cleared when the value pool is full.
    """

    def __init__(self, compute: Callable[[list[str]], pa.ListArray], dtype: type):
        self._compute = compute
        self._slots = np.zeros(
            _SLOTS, [("key", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self._pool = np.empty(_POOL, dtype)
        self._used = 0

    def __call__(self, vocabulary: pa.Array, codes: np.ndarray) -> pa.ListArray:
        """Return the list for each word in ``vocabulary[codes]``, computing it on a cache miss."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, python_values(vocabulary.view(pa.binary())))
        )
        hash_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        slot_indices = (hash_halves[:, 0] % _SLOTS).view(np.int64)
        keys = hash_halves[:, 1]
        slots = self._slots[slot_indices]
        is_miss = slots["key"] != keys
        hits = slots[~is_miss]
        computed = self._compute(python_values(vocabulary.filter(is_miss)))
        new_values = computed.flatten().to_numpy()
        new_lengths = computed.value_lengths().to_numpy()
        values = np.concatenate(
            [self._pool[concat_ranges(hits["start"], hits["length"])], new_values]
        )
        offsets = np.cumsum(np.concatenate([[0], hits["length"], new_lengths]))
        self._remember(slot_indices[is_miss], keys[is_miss], new_values, new_lengths)
        result_indices = (
            np.where(is_miss, len(hits) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return to_list_array(values, offsets).take(result_indices[codes])

    def _remember(
        self,
        places: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        if len(values) > _POOL:
            return
        if self._used + len(values) > _POOL:
            self._slots[:], self._used = 0, 0
        starts = self._used + np.cumsum(lengths) - lengths
        self._slots[places] = np.rec.fromarrays(
            [keys, starts, lengths], self._slots.dtype
        )
        self._pool[self._used : self._used + len(values)] = values
        self._used += len(values)
