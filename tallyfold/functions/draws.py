"""Deterministic random values derived from a seed, a purpose label and row keys.

Unlike `rand()`, these values do not depend on partitioning, so file layout, cluster size and
task retries never change a result. Different purpose labels produce independent random streams.
"""

import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 20200712
# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# The five primes of the XXH64 hash function, and the seed that Spark uses.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_XXH64_SEED = 42


def random_bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniform random 64-bit integer. Rows that differ only in a trailing bigint key never collide."""
    return F.xxhash64(F.lit(f"{purpose}/{seed}"), *keys)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniform random double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, purpose, *keys), 11) / 2.0**53


def random_index(
    size: Column | int, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Return a uniform random integer from 0 to `size - 1`."""
    return F.pmod(random_bits(seed, purpose, *keys), F.lit(size))


def xxhash64_longs(*columns: np.ndarray | int) -> np.ndarray:
    """Compute Spark's `xxhash64` for bigint columns in NumPy, so tasks can reproduce a query's random values."""
    prime1, prime2, prime3, prime4, prime5 = np.array(_XXH64_PRIMES, dtype=np.uint64)
    state = np.full(1, _XXH64_SEED, np.uint64)
    for column in columns:
        lane = np.array(column, np.int64, ndmin=1).view(np.uint64) * prime2
        state = (state + prime5 + 8) ^ ((lane << 31 | lane >> 33) * prime1)
        state = (state << 27 | state >> 37) * prime1 + prime4
        state = (state ^ state >> 33) * prime2
        state = (state ^ state >> 29) * prime3
        state ^= state >> 32
    return state.view(np.int64)


def create_rng(seed: int, purpose: str, *keys: int) -> np.random.Generator:
    """Create a deterministically seeded NumPy generator for use inside a task."""
    seed_words = [int(word) % 2**64 for word in (seed, *keys)]
    return np.random.default_rng([*seed_words, zlib.crc32(purpose.encode())])


def sample_distinct_indexes(
    row_seeds: np.ndarray, population_sizes: np.ndarray | int, sample_size: int
) -> np.ndarray:
    """Uniformly sample `sample_size` distinct indexes below each row's population size, seeded by `random_bits`.

    Uses Floyd's algorithm, vectorised across rows. The cost is independent of the population sizes.
    """
    increment, multiplier1, multiplier2 = np.array(_SPLITMIX, dtype=np.uint64)
    state = row_seeds.astype(np.uint64)
    samples = np.empty((sample_size, len(row_seeds)), dtype=np.int64)
    for i in range(sample_size):
        state += increment
        mixed = (state ^ (state >> 30)) * multiplier1
        mixed = (mixed ^ (mixed >> 27)) * multiplier2
        max_index = np.asarray(population_sizes, dtype=np.int64) - sample_size + i
        index = ((mixed ^ (mixed >> 31)) >> 1).astype(np.int64) % (max_index + 1)
        samples[i] = np.where((samples[:i] == index).any(axis=0), max_index, index)
    return samples.T
