"""Repeatable draws and block numbers, taken from a row's key.

Unlike ``rand``, they survive repartitioning, task retries and new rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col

_HASH_RANGE = 2**32


def key_digest(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """The MD5 hex digest of ``seed:key:key...``, with a null key written as empty text.

    Its first 8 digits, over 2^32, are the row's *draw* from ``[0, 1)``. Every SQL engine has MD5,
    so a split made here can be reproduced elsewhere.
    """
    parts = [F.coalesce(col(key).cast("string"), F.lit("")) for key in keys]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


def is_in_sample(digest: Column, fraction: float) -> Column:
    """Whether the draw is below a fraction. Hex digits sort like numbers, which saves parsing."""
    limit = math.ceil(fraction * _HASH_RANGE)
    return F.lit(True) if limit >= _HASH_RANGE else digest < f"{limit:08x}"


def digest_to_uniform(digest: Column) -> Column:
    """The draw as a number."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(_HASH_RANGE)


def hash_bucket(key: ColumnOrName, n_blocks: int) -> Column:
    """Spread integer keys of any width evenly over blocks numbered from 0."""
    return F.pmod(F.xxhash64(col(key).cast("long")), F.lit(n_blocks)).cast("int")


def fingerprint(columns: Sequence[str]) -> Column:
    """An aggregate that names a set of distinct rows, to tell whether saved work still applies."""
    return F.concat_ws(
        "-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*map(col, columns))))
    )
