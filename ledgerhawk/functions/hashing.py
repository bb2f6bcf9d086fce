"""Portable seeded uniforms.

``rand(seed)`` depends on how rows are partitioned. Every random draw here is
instead a pure function of (seed, row key, draw name): the first 13 hex digits
of an MD5 digest, read as an integer and divided by 2^52, give a uniform in
[0, 1) that is the same on any cluster layout and is reproducible in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def uniform_hash(seed: int, draw: str, *keys) -> Column:
    """Uniform [0, 1) double from ``md5(seed:draw:key1:key2...)``."""
    parts = [F.lit(str(seed)), F.lit(draw)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_TWO_52)
