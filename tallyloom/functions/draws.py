"""Repeatable random draws.

Every draw is a hash of a seed and the row's key. Unlike ``rand``, it does not depend on partitioning or row order, so a
task that is run again after an executor was lost draws the same numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, columns

DEFAULT_SEED = 42


def seeded_hash(keys: Sequence[ColumnLike], seed: int = DEFAULT_SEED) -> Column:
    """The hexadecimal MD5 of ``seed:key:key...``, which any other tool can reproduce."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *[key.cast("string") for key in columns(keys)]
        )
    )


def uniform(
    keys: Sequence[ColumnLike], seed: int = DEFAULT_SEED, stream: str = ""
) -> Column:
    """A number from 0 up to but excluding 1. Different streams give independent draws for the same key."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}:{stream}"), *columns(keys)), 11
    ) / float(2**53)


def seeded_randint(
    count: int, keys: Sequence[ColumnLike], seed: int = DEFAULT_SEED, stream: str = ""
) -> Column:
    """A whole number from 1 to ``count``."""
    return F.floor(uniform(keys, seed, stream) * count) + 1
