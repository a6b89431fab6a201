"""Executor-side NumPy and Arrow helpers for tokenization, hashing and finding runs of values."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Intermediate arrays are many times larger than their text; this size keeps them in the CPU cache.
_CHUNK_SIZE = 1 << 19
_MAX_VECTORISED_WORD_BYTES = 24
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts:
    """Word offsets for UTF-8 texts, concatenated in `data` with line feeds around each text.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `offsets[t]` and contains words
    `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Pad the buffer so that an 8-byte read from any offset within a word stays in bounds.
        self.data = np.frombuffer(b"\n".join([b"", *texts, b" " * 8]), np.uint8)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_whitespace = (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) <= 4)
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = transitions[::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * GOLDEN_GAMMA
        pending = slice(None)
        for offset in range(0, _MAX_VECTORISED_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS.take(lengths[pending] - offset, mode="clip")
            block = blocks[self.starts[pending] + offset] & mask
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = np.flatnonzero(lengths > offset + 8)
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(32)
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `window_size` values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].astype(np.uint64)
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on 64-bit hashes."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def chunk_slices(
    lengths: Sequence[int], target_size: int = _CHUNK_SIZE
) -> Iterator[slice]:
    """Yield consecutive slices of texts, ending each once its total length reaches `target_size`."""
    start = current_size = 0
    for stop, length in enumerate(lengths, 1):
        current_size += length
        if current_size >= target_size or stop == len(lengths):
            yield slice(start, stop)
            start, current_size = stop, 0


def to_struct_array(**fields: Sequence) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def pack_binary(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Group values like `to_list_array`, but pack them as raw bytes, which Spark transfers faster.

    By default, each matrix row becomes one binary value.
    """
    offsets = np.arange(len(values) + 1) if offsets is None else offsets
    byte_offsets = (offsets * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Decode a `pack_binary` column into a matrix with `width` values per row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from a partition sorted by non-null numeric `keys`.

    With many small groups, this is much cheaper than one JVM round trip per group.
    """
    buffer, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, length in zip(*find_runs(*key_columns)):
            key = [values[start] for values in key_columns]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, length))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def coalesce_batches(
    parts: Iterable[dict[str, list[int | bytes]]],
) -> Iterator[pa.RecordBatch]:
    """Coalesce many small results, each a dict of columns, into larger record batches."""
    buffer, buffered_bytes = defaultdict(list), 0
    for part in parts:
        for name, values in part.items():
            buffer[name] += values
            buffered_bytes += sum(map(sys.getsizeof, values))
        if buffered_bytes >= _CHUNK_SIZE:
            yield pa.record_batch(buffer)
            buffer, buffered_bytes = defaultdict(list), 0
    if buffered_bytes:
        yield pa.record_batch(buffer)
