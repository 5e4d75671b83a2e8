"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatterlake.llm import arrays

_EMPTY_SLOT = np.uint64(2**64 - 1)

# A signature value stores a rank in its high bits and a random fraction in this many low bits.
_FRACTION_BITS = 48


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, with per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and
    a text with no words has none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    words_remaining = np.cumsum(np.bincount(words.rows))[words.rows] - np.arange(
        len(hashes)
    )
    shingles = hashes.copy()
    for shift in range(1, width):
        extended = arrays.splitmix64(shingles[:-shift]) + hashes[shift:]
        np.copyto(shingles[:-shift], extended, where=words_remaining[:-shift] > shift)
    is_shingle = (words_remaining >= width) | arrays.changes(words.rows)
    shingles = shingles[is_shingle]
    rows = words.rows[is_shingle]

    row_indices = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(rows, row_indices).tolist()):
        shingles[start:end].sort()
    is_distinct = arrays.changes(shingles) | arrays.changes(rows)
    return shingles[is_distinct], np.searchsorted(rows[is_distinct], row_indices)


def signatures(elements: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a signature of ``length`` values for each set.

    The fraction of positions at which two signatures match estimates the sets' Jaccard similarity.

    Each element has its own permutation of the slots. Its candidate value for the ``j``-th slot is
    ``j`` plus a random fraction, and each slot keeps the minimum. An element therefore has a low
    rank in only a few slots, which reduces variance compared with independent hashes. A set is done
    once all its slots are filled, since later ranks can only give larger values, so a long text
    needs just one or two ranks.

    The permutations are affine, over a prime number of slots. They need no per-element table, and
    the ranks of any two slots have the same distribution as under a uniform random permutation.
    """
    n_slots = next(
        n for n in count(max(length, 2)) if all(n % factor for factor in range(2, n))
    )
    set_sizes = np.diff(offsets)
    values = np.full((len(set_sizes), n_slots), _EMPTY_SLOT)
    active_sets = np.flatnonzero(set_sizes)
    rows = np.repeat(np.arange(len(set_sizes)) * n_slots, set_sizes)
    state = arrays.splitmix64(elements)
    slots = ((state >> 32) * np.uint64(n_slots) >> 32).view(np.int64)
    strides = ((state & 0xFFFFFFFF) * np.uint64(n_slots - 1) >> 32).view(np.int64) + 1
    for rank in range(n_slots):
        if not len(active_sets):
            break
        state = arrays.splitmix64(state)
        candidates = np.uint64(rank << _FRACTION_BITS) | state >> (64 - _FRACTION_BITS)
        np.minimum.at(values.reshape(-1), rows + slots, candidates)
        has_empty_slot = values[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.all():
            is_active = np.repeat(has_empty_slot, set_sizes[active_sets])
            rows, state, slots, strides = (
                arr[is_active] for arr in (rows, state, slots, strides)
            )
            active_sets = active_sets[has_empty_slot]
        slots += strides
        slots -= n_slots * (slots >= n_slots)
    return values[:, :length]


def compute_band_keys(values: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` LSH bands and hash each band with its index."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(values), 1))
    for start in range(0, values.shape[1], n_bands):
        keys = arrays.splitmix64(keys) + values[:, start : start + n_bands]
    return keys.view(np.int64)
