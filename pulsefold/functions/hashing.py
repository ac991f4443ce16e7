"""Pseudorandom values hashed from row keys, deterministic across task retries and partitionings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    xxhash64,
)


def uniform(salt: str, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1); different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(salt), *keys), 11) / float(1 << 53)


def hash_bucket(salt: str, key: Column | str, n_buckets: Column | int) -> Column:
    """Hash ``key`` to a bucket from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(lit(salt), key), lit(n_buckets))


def held_out(key: str, seed: int, test_fraction: float) -> Column:
    """Return whether a row belongs to the test set. Uses MD5 so other tools can reproduce the split."""
    if not 0 <= test_fraction < 1:
        raise ValueError("The test share must be at least 0 and below 1.")
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return digest < format(int(test_fraction * 0x10000), "04x")
