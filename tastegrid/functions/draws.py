"""Deterministic pseudo-random column expressions.

Each value depends only on the row's keys, never on partitioning or row order, so a task retried
after executor loss produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from tastegrid import defaults

# Portable generator: (FIRST_MULTIPLIER * a + SECOND_MULTIPLIER * b + seed)^2 mod MODULUS.
FIRST_MULTIPLIER = 7919
SECOND_MULTIPLIER = 104729
MODULUS = 1000003

DOUBLE_BITS = 53


def portable_random_int(
    first_key: str | Column, second_key: str | Column, seed: int = defaults.SEED
) -> Column:
    """Return an integer in ``[0, MODULUS)``, reproducible on any system with 64-bit integers."""
    modulus = lit(MODULUS).cast("bigint")
    combined_key = FIRST_MULTIPLIER * pmod(
        first_key, modulus
    ) + SECOND_MULTIPLIER * pmod(second_key, modulus)
    residue = (combined_key + seed % MODULUS) % modulus
    return residue * residue % modulus


def random_uniform(seed: int, *keys: str | Column) -> Column:
    """Return a uniform value in ``[0, 1)``, independent for each seed and combination of keys."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - DOUBLE_BITS)
    return bits / float(2**DOUBLE_BITS)
