"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nystroem approximation.

Similarity is measured by the short character subsequences that two strings share, with each occurrence
down-weighted for every character it skips. Inserting a character therefore only reduces the weights of
a word's subsequences. Occurrences with so many gaps that their weight is negligible are pruned (Seewald
and Kleedorfer, 2007). Strings are padded with a space on each side to capture prefixes and suffixes,
and the kernel is normalised to 1 for equal strings.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pandas as pd

from eventferry.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from eventferry.llm.words import mix64

_BLOCK_CELLS = 1 << 17
_GAIN_SLOTS = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)


@dataclass(frozen=True)
class _Block:
    """A batch of equal-length strings: their input indices, and the key and weight of every subsequence occurrence."""

    places: np.ndarray
    keys: np.ndarray
    decays: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of the given ``lengths`` that skip up to ``max_gaps`` characters, weighted by ``decay`` per skip."""

    lengths: tuple[int, ...] = (3, 4, 5)
    max_gaps: int = 2
    decay: float = 0.7

    @cached_property
    def shapes(self) -> list[tuple[np.ndarray, float]]:
        """All subsequence patterns, as offsets from the first character, with their weights."""
        patterns = (
            offsets
            for length in self.lengths
            for offsets in _subsequence_positions(
                length + self.max_gaps, length, self.max_gaps
            ).T
        )
        return [
            (offsets, self.decay ** (offsets[-1] + 1 - len(offsets)))
            for offsets in patterns
            if not offsets[0]
        ]

    def least_norm(self, width: int) -> float:
        """Return the minimum norm of a padded string of ``width`` characters, reached when no subsequence repeats."""
        return (
            sum(
                max(width - offsets[-1], 0) * decay**2 for offsets, decay in self.shapes
            )
            ** 0.5
        )

    def blocks(self, strings: Sequence[str]) -> Iterator[_Block]:
        """Yield blocks of equal-length strings, so that subsequence extraction can be vectorised."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, run_offsets(sizes[order])[:-1])[1:]:
            width = int(sizes[group[0]]) + 2
            if not (
                positions_by_length := [
                    _subsequence_positions(width, length, self.max_gaps)
                    for length in self.lengths
                    if length <= width
                ]
            ):
                continue
            decays = self.decay ** np.concatenate(
                [
                    positions[-1] - positions[0] + 1 - len(positions)
                    for positions in positions_by_length
                ]
            )
            for indices in np.array_split(
                group, 1 + len(group) * len(decays) // _BLOCK_CELLS
            ):
                padded = "".join([f" {strings[index]} " for index in indices.tolist()])
                char_hashes = mix64(
                    np.frombuffer(padded.encode("utf-32-le"), np.uint32)
                ).reshape(-1, width)
                keys = np.hstack(
                    [_keys(char_hashes, positions) for positions in positions_by_length]
                )
                yield _Block(indices, keys, decays, _norms(keys, decays))


@dataclass(frozen=True)
class KernelSum:
    """The function ``x -> sum(c[i] * kernel(x, landmark[i]))``, stored as one weight per subsequence.

    Evaluation cost is independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    keys: pd.Index
    weights: np.ndarray

    def __call__(self, strings: Sequence[str]) -> np.ndarray:
        values = np.zeros(len(strings))
        weights = np.append(self.weights, 0.0)
        for block in self.kernel.blocks(strings):
            values[block.places] = (
                weights[_lookup_indices(block.keys, self.keys)]
                @ block.decays
                / block.norms
            )
        return values

    def ceilings(
        self,
        text: str,
        boundaries: np.ndarray,
        start_indices: np.ndarray,
        end_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute an upper bound on the value of each substring ``text[boundaries[start] : boundaries[end]]`` in one pass.

        The bound ignores negative weights and uses the minimum possible norm for a string of that length.
        """
        max_span = max(self.kernel.lengths) + self.kernel.max_gaps
        padded = np.frombuffer(
            f"{' ' * max_span}{text}{' ' * max_span}".encode("utf-32-le"), np.uint32
        )
        char_hashes = mix64(padded).astype(np.uint32)
        padding = np.full(len(boundaries), char_hashes[0])
        inner_gains = self._gains(
            [
                char_hashes[max_span + offset :][: len(text)]
                for offset in range(max_span)
            ]
        )
        prefix_gains = self._gains(
            [
                padding,
                *(
                    char_hashes[boundaries + max_span + offset]
                    for offset in range(max_span - 1)
                ),
            ]
        )
        suffix_gains = self._gains(
            [
                *(char_hashes[boundaries + offset] for offset in range(1, max_span)),
                padding,
            ],
            at_end=True,
        )
        cumulative_gains = np.append(0, np.cumsum(inner_gains, dtype=np.float64))
        starts = boundaries[start_indices]
        ends = boundaries[end_indices]
        inner_sums = (
            cumulative_gains[np.maximum(ends + 1 - min(self.kernel.lengths), starts)]
            - cumulative_gains[starts]
        )
        widths = ends - starts + 2
        norms = np.array(
            [
                self.kernel.least_norm(max(width, max_span))
                for width in range(widths.max(initial=0) + 1)
            ]
        )
        # The epsilon covers rounding error. Short strings are unbounded, as one subsequence may include both padding spaces.
        return np.where(
            widths > max_span,
            (prefix_gains[start_indices] + inner_sums + suffix_gains[end_indices])
            / norms[widths]
            + 1e-4,
            np.inf,
        )

    def _gains(self, columns: list[np.ndarray], at_end: bool = False) -> np.ndarray:
        """Return each row's maximum contribution from subsequences that start in the first column (end in the last if ``at_end``)."""
        gains = np.zeros(len(columns[0]), np.float32)
        for start in range(0, len(gains), _BLOCK_CELLS // 4):
            row_slice = slice(start, start + _BLOCK_CELLS // 4)
            for offsets, decay in self.kernel.shapes:
                first, *rest = offsets + (len(columns) - 1 - offsets[-1]) * at_end
                keys = columns[first][row_slice].copy()
                for offset in rest:
                    keys *= _HASH_MULTIPLIER.astype(np.uint32)
                    keys += columns[offset][row_slice]
                gains[row_slice] += np.float32(decay) * self._gain_table.take(
                    keys & (_GAIN_SLOTS - 1), mode="wrap"
                )
        return gains

    @cached_property
    def _gain_table(self) -> np.ndarray:
        """A lookup table from a key's low bits to the maximum subsequence weight in that slot, floored at 0."""
        table = np.zeros(_GAIN_SLOTS, np.float32)
        np.maximum.at(
            table,
            (self.keys.to_numpy() % _GAIN_SLOTS).astype(np.int64),
            self.weights.astype(np.float32),
        )
        return table


class Nystroem:
    """A feature map whose dot products approximate the kernel. They are exact when either string is a landmark."""

    def __init__(self, landmarks: Sequence[str], kernel: SubsequenceKernel):
        self.landmarks, self.kernel = landmarks, kernel
        blocks = list(kernel.blocks(landmarks))
        keys, key_indices = np.unique(
            np.concatenate([b.keys.ravel() for b in blocks]), return_inverse=True
        )
        self._keys = pd.Index(keys)
        landmark_indices = np.concatenate(
            [np.repeat(b.places, len(b.decays)) for b in blocks]
        )
        weights = np.concatenate(
            [(b.decays / b.norms[:, None]).ravel() for b in blocks]
        )
        # Build an inverted index from each subsequence to the landmarks that contain it and its weight in each.
        postings, posting_indices = np.unique(
            key_indices * len(landmarks) + landmark_indices, return_inverse=True
        )
        self._key_numbers, self._owners = np.divmod(postings, len(landmarks))
        self._weights = np.bincount(posting_indices, weights)
        self._offsets = lengths_to_offsets(
            np.bincount(self._key_numbers, minlength=len(self._keys) + 1)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(landmarks))
        stable = eigenvalues > 1e-6 * eigenvalues[-1]
        self._whitening = eigenvectors[:, stable] / np.sqrt(eigenvalues[stable])

    def similarities(self, strings: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between the strings (rows) and the landmarks (columns)."""
        values = np.zeros((len(strings), len(self.landmarks)))
        for block in self.kernel.blocks(strings):
            values[block.places] = self._similarities(block)
        return values

    def embed(self, strings: Sequence[str]) -> np.ndarray:
        vectors = np.zeros((len(strings), self._whitening.shape[1]), np.float32)
        for block in self.kernel.blocks(strings):
            vectors[block.places] = self._similarities(block) @ self._whitening
        return vectors

    def linear_function(self, direction: np.ndarray) -> KernelSum:
        """Return the function ``x -> embed(x) @ direction``."""
        coefficients = self._whitening @ direction
        weights = np.bincount(
            self._key_numbers, self._weights * coefficients[self._owners]
        )
        return KernelSum(self.kernel, self._keys, weights)

    def _similarities(self, block: _Block) -> np.ndarray:
        key_indices = _lookup_indices(block.keys, self._keys).ravel()
        lengths = np.diff(self._offsets)[key_indices]
        posting_indices = concat_ranges(self._offsets[key_indices], lengths)
        products = (
            np.repeat((block.decays / block.norms[:, None]).ravel(), lengths)
            * self._weights[posting_indices]
        )
        shape = len(block.places), len(self.landmarks)
        rows = np.repeat(
            np.arange(shape[0]), lengths.reshape(block.keys.shape).sum(axis=1)
        )
        return np.bincount(
            rows * shape[1] + self._owners[posting_indices],
            products,
            shape[0] * shape[1],
        ).reshape(shape)


def _lookup_indices(keys: np.ndarray, known_keys: pd.Index) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is missing."""
    return known_keys.get_indexer(keys.ravel()).reshape(keys.shape)


@cache
def _subsequence_positions(width: int, length: int, max_gaps: int) -> np.ndarray:
    """Return the positions of every subsequence occurrence in a string of ``width`` characters, one occurrence per column."""
    max_span = length + max_gaps
    continuations = (
        combinations(range(first + 1, min(first + max_span, width)), length - 1)
        for first in range(width)
    )
    return np.array(
        [
            (first, *rest)
            for first, choices in enumerate(continuations)
            for rest in choices
        ]
    ).T


def _keys(char_hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    keys = char_hashes.take(positions[0], 1)
    for next_positions in positions[1:]:
        keys *= _HASH_MULTIPLIER
        keys += char_hashes.take(next_positions, 1)
    return keys


def _norms(keys: np.ndarray, decays: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each string's feature vector, summing the weights of occurrences of the same subsequence."""
    index_bits = np.uint64(len(decays).bit_length())
    sorted_keys = np.sort(
        keys >> index_bits << index_bits | np.arange(len(decays), dtype=np.uint64),
        axis=1,
    )
    is_run_start = np.ones(keys.shape, bool)
    is_run_start[:, 1:] = (sorted_keys[:, 1:] ^ sorted_keys[:, :-1]) >> index_bits
    weights = decays.take((sorted_keys & (1 << index_bits) - 1).view(np.int64).ravel())
    totals = np.bincount(np.cumsum(is_run_start) - 1, weights)
    return np.sqrt(
        np.add.reduceat(totals**2, lengths_to_offsets(is_run_start.sum(axis=1))[:-1])
    )
