"""Shared Arrow and NumPy helpers that operators run on executors."""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target amount of text a task processes at a time. A single longer text is not split.
CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 512

_READ_AHEAD_BYTES = 64 << 20


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that split a string or binary column into chunks of about ``chunk_bytes``.

    Unused memory is then released to the OS. Workers are reused across tasks and would otherwise
    retain each allocator's peak memory across all the jobs they have run.
    """
    row_sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    yield from iter_equal_runs((np.cumsum(row_sizes) - row_sizes) // chunk_bytes)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold about ``chunk_bytes`` of ``column``."""
    for batch in _read_ahead(batches):
        for rows in iter_chunk_slices(batch[column], chunk_bytes):
            yield batch[rows]


def _read_ahead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer about ``_READ_AHEAD_BYTES`` of input batches before yielding them.

    A worker that writes a lot of output while input is pending fills its socket buffers in both
    directions, and a packet dropped at that point can hang it indefinitely.
    """
    buffered, n_bytes = deque(), 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _READ_AHEAD_BYTES:
            n_bytes = 0
            while buffered:
                yield buffered.popleft()
    while buffered:
        yield buffered.popleft()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one; the first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    starts = np.flatnonzero(changes(values)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    lengths = lengths.astype(np.int64)
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order, each with its ``vocabulary`` index and source row."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_values(self.vocabulary.cast(pa.binary()).to_numpy(False))[
            self.codes
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Nulls produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(word_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy()
    )
