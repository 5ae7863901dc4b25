"""Keyed random draws that do not depend on partitioning.

Seeded ``rand()`` follows the partition layout, so a rerun on a different
cluster would give different values.  Every draw here is instead a hash of a
key ``seed|tag|sample|feature|step``: the same key gives the same number on any
engine and any layout.  Use ``-1`` for an axis the draw does not vary over, and
a distinct ``tag`` for every independent draw.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hex digits of MD5 give a 52-bit integer; 2**52 scales it into (0, 1).
_HEX_DIGITS = 13
_SCALE = float(2**52)


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def draw_key(seed, tag: str, *parts) -> Column:
    return F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[_as_col(p) for p in parts])


def uniform(seed, tag: str, *parts) -> Column:
    """Uniform draw strictly inside (0, 1) keyed on ``seed``, ``tag`` and ``parts``."""
    digest = F.md5(draw_key(seed, tag, *parts))
    bits = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_SCALE)


def uniform_between(lo, hi, seed, tag: str, *parts) -> Column:
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return lo_c + (hi_c - lo_c) * uniform(seed, tag, *parts)


def normal(seed, tag: str, *parts) -> Column:
    """Standard normal draw by Box-Muller on two keyed uniforms."""
    u1 = uniform(seed, f"{tag}.a", *parts)
    u2 = uniform(seed, f"{tag}.b", *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def uniform_py(seed, tag: str, *parts) -> float:
    """The same draw computed in plain Python, for executors and tests."""
    key = "|".join([str(seed), tag, *[str(p) for p in parts]])
    digest = hashlib.md5(key.encode("utf-8")).hexdigest()
    return (int(digest[:_HEX_DIGITS], 16) + 0.5) / _SCALE
