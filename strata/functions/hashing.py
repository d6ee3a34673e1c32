"""Portable keyed hash used for every reproducible random choice.

``h(salt, key)`` is the integer value of the first 13 hex digits of
``md5('<salt>:<key>')``. It depends only on the salt and the key, never on
partitioning or the order rows arrive in, and the same value is easy to
compute in any SQL engine, so splits can be checked independently.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: h(salt, key) lies in [0, HASH_RANGE).
HASH_RANGE = 1 << 52
HASH_BITS = 52


def keyed_hash(salt, key: Column | str) -> Column:
    """h(salt, key) as a BIGINT column expression; ``salt`` may be a value or a
    string Column (for per-repeat salts such as '1923-<r>')."""
    k = F.col(key) if isinstance(key, str) else key
    s = salt if isinstance(salt, Column) else F.lit(str(salt))
    text = F.concat_ws(":", s.cast("string"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def keyed_hash_py(salt, key) -> int:
    """Same hash evaluated in Python (for tests and small driver-side checks)."""
    digest = hashlib.md5(f"{salt}:{key}".encode()).hexdigest()
    return int(digest[:13], 16)
