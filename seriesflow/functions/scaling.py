"""Min-max scaling as Column arithmetic.

``scale`` divides by the range plus a tiny epsilon, so a constant series
maps to 0 rather than failing; ``inverse`` has no epsilon and undoes
``scale`` up to the epsilon's effect. Neither clips: values outside the
fitted range land outside [0, 1].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-12


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def minmax_scale(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``(x - lo) / ((hi - lo) + 1e-12)``."""
    return (_c(x) - _c(lo)) / ((_c(hi) - _c(lo)) + F.lit(EPS))


def minmax_inverse(z: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``z * (hi - lo) + lo``."""
    return _c(z) * (_c(hi) - _c(lo)) + _c(lo)
