"""Array helpers for work inside tasks. Rows of uneven length lie end to end, with an array of borders."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# From this many values on, it pays to compress each of their bytes with a code table of its own.
LONG_ROW_THRESHOLD = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """The row of every element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The runs `start, start + 1, ...` of the given sizes, end to end."""
    borders = sizes_to_offsets(sizes)
    return np.repeat(starts - borders[:-1], sizes) + np.arange(borders[-1])


def row_sums(
    values: np.ndarray, borders: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(len(borders) - 1, dtype)
    filled = borders[1:] > borders[:-1]
    sums[filled] = np.add.reduceat(values, borders[:-1][filled], dtype=dtype)
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The borders of the runs of equal neighbours."""
    is_border = np.ones(len(values) + 1, bool)
    is_border[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_border)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[find_run_offsets(ordered)[:-1]]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and the place of every value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of every value in `known`, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into stretches whose sizes add up to `most` or less. A larger row stands alone."""
    borders, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(borders, borders[first] + most, "right")) - 1
        )
        yield slice(first, end)
        first = end


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers: narrowed to the width they need, like bytes side by side."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """The reverse of `pack`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(planes, axis=1)
        .view(f"<u{packed[0]}")
        .ravel()
        .astype(dtype, copy=False)
    )


def _compress_planes(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    if planes.shape[1] < LONG_ROW_THRESHOLD:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def pack_rows(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """Like `pack` for each row, but much faster where the rows are many and short."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = np.ascontiguousarray(
        values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    )
    head = bytes([width])
    compressor = zstandard.ZstdCompressor(1)
    rows = [
        head + _compress_planes(compressor, planes[:, start:end])
        for start, end in pairwise(borders.tolist())
    ]
    return pa.array(rows, pa.binary())


def unpack_rows(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of packed rows, end to end, and their borders."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(row[1:]), np.uint8).reshape(row[0], -1)
        for row in rows.to_pylist()
    ]
    borders = sizes_to_offsets([part.shape[1] for part in parts])
    width = max(map(len, parts), default=1)
    planes = np.zeros((width, borders[-1]), np.uint8)
    for part, (start, end) in zip(parts, pairwise(borders.tolist())):
        planes[: len(part), start:end] = part
    return np.stack(planes, axis=1).view(f"<u{width}").ravel().astype(np.int64), borders
