"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIXER = 0xBF58476D1CE4E5B9


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts_and_sizes(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive batch slices; each may exceed ``limit`` by less than its last item."""
    for start, size in zip(
        *run_starts_and_sizes(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    ):
        yield slice(int(start), int(start + size))


def merge_spans(
    keys: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans that have the same keys.

    Returns the first row index and end offset of each merged span, ordered by keys and start.
    """
    order = np.lexsort([starts, *reversed(keys)])
    group_offsets = np.cumsum(run_start_mask(*(key[order] for key in keys))) << 32
    max_ends = np.maximum.accumulate(ends[order] + group_offsets)
    run_starts, sizes = run_starts_and_sizes(
        starts[order] + group_offsets > np.append(0, max_ends)[:-1]
    )
    return order[run_starts], (max_ends - group_offsets)[run_starts + sizes - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers so that all output bits are pseudorandom."""
    mixed = values.astype(np.uint64, copy=False) * np.uint64(GOLDEN)
    mixed ^= mixed >> 32
    mixed *= np.uint64(MIXER)
    mixed ^= mixed >> 29
    return mixed


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each window of ``width`` unsigned values, by doubling."""
    if width == 1:
        return values
    half, modulus = width // 2, 256**values.itemsize
    half_hashes = rolling_hash(values, half)
    hashes = half_hashes[:-half] * pow(MIXER, half, modulus) + half_hashes[half:]
    return (
        hashes[:-1] * (MIXER % modulus) + values[width - 1 :] if width % 2 else hashes
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def window_codes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Encode each window of ``width`` symbols as an integer, using sorting and prefix doubling.

    Codes preserve the lexicographic order of their windows and, unlike hashes, never collide.
    """
    codes = symbols.astype(np.int64)
    for step in _doubling_steps(width):
        if codes.max(initial=0) >= 2**31:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes[:-step] * (codes.max(initial=0) + 1) + codes[step:]
    return codes


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        yield step
