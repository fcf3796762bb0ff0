"""Hashing and ragged-array helpers for the numpy code inside tasks."""

import gc
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX64_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# The two multipliers that finish a MurmurHash3.
MIX32_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
# This many powers of a base are kept, which covers a usual slice of text.
POWER_CACHE_SIZE = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit unsigned integers one-to-one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(MIX64_MULTIPLIERS[0])
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(MIX64_MULTIPLIERS[1])
    mixed ^= mixed >> np.uint64(31)
    return mixed


def mix32(values: np.ndarray) -> np.ndarray:
    """Scramble 32-bit unsigned integers one-to-one; processors multiply several at a time."""
    mixed = values ^ (values >> np.uint32(16))
    mixed *= np.uint32(MIX32_MULTIPLIERS[0])
    mixed ^= mixed >> np.uint32(13)
    mixed *= np.uint32(MIX32_MULTIPLIERS[1])
    return mixed


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """``values % divisor``; numpy is several times quicker at dividing by a constant."""
    return values - values // divisor * divisor


def generate_seeds(count: int, first: int = 0) -> np.ndarray:
    """``count`` fixed random 64-bit values, from number ``first`` of an endless series."""
    return mix64(
        np.arange(first + 1, first + count + 1, dtype=np.uint64)
        * np.uint64(GOLDEN_GAMMA)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For runs of these sizes laid end to end, the run that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges with these starts and sizes, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; 0 for an empty run."""
    sums = np.zeros(len(sizes), values.dtype)
    filled = sizes > 0
    sums[filled] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][filled])
    return sums


def segment_counts(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each of the non-empty runs that begin at ``starts``."""
    return np.add.reduceat(flags, starts, dtype=np.uint32).astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into stretches whose sizes add up to about ``limit``. No row is cut."""
    stretch = sizes_to_offsets(sizes)[:-1] // limit
    cuts = [*np.flatnonzero(np.diff(stretch, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def reuse_freed_memory() -> None:
    """Spare a task the page faults of having each slice's arrays mapped anew.

    The C allocator keeps freed memory of up to twice the largest block that it has unmapped so far.
    """
    np.empty(12 << 20, np.uint8)


@cache
def settle_imports() -> None:
    """Spare a worker walking all objects of the imported libraries for garbage after every task."""
    gc.collect()
    gc.freeze()


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.empty(count, np.uint64)
    powers[0] = known = 1
    while known < count:
        step = min(known, count - known)
        factor = np.uint64(pow(base, known, 1 << 64))
        np.multiply(powers[:step], factor, out=powers[known : known + step])
        known += step
    return powers


@cache
def _cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, POWER_CACHE_SIZE)


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= POWER_CACHE_SIZE
        else _compute_powers(base, count)
    )


class SpanHasher:
    """Hashes any span of a sequence in constant time; equal spans hash alike wherever they lie."""

    def __init__(self, values: np.ndarray):
        terms = np.empty(len(values) + 1, np.uint64)
        terms[0], terms[1:] = 1, values
        terms *= _get_powers(GOLDEN_GAMMA, len(terms))
        self._sums = np.cumsum(terms, out=terms)
        self._shifts = _get_powers(pow(GOLDEN_GAMMA, -1, 1 << 64), len(terms))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])
