"""Support thresholds in exact arithmetic.

A relative support ``s`` and a transaction count ``N`` give the absolute
threshold ``ceil(s * N)``, at least 1.  The product is taken on the decimal
text of ``s`` with :class:`fractions.Fraction`, so ``0.14 * 50`` is exactly 7
(floating point would give 7.000000000000001 and demand 8).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction


def exact_fraction(s: float | str | Fraction) -> Fraction:
    """The exact decimal value of ``s`` as written (``0.1`` is 1/10)."""
    if isinstance(s, Fraction):
        return s
    return Fraction(str(s))


def min_count_for(min_support: float | str | Fraction, n_transactions: int) -> int:
    """``ceil(min_support * n_transactions)`` computed exactly, at least 1."""
    frac = exact_fraction(min_support)
    if not (0 < frac <= 1):
        raise ValueError(f"min_support must be in (0, 1], got {min_support}")
    return max(1, math.ceil(frac * n_transactions))


@dataclass(frozen=True)
class Threshold:
    """Exactly one of a relative support in (0, 1] or an absolute count >= 1."""

    min_support: float | str | None = None
    min_count: int | None = None

    def __post_init__(self):
        if (self.min_support is None) == (self.min_count is None):
            raise ValueError("give exactly one of min_support or min_count")
        if self.min_count is not None and self.min_count < 1:
            raise ValueError("min_count must be at least 1")
        if self.min_support is not None:
            exact_fraction(self.min_support)
            min_count_for(self.min_support, 1)

    def count_for(self, n_transactions: int) -> int:
        if self.min_count is not None:
            return int(self.min_count)
        return min_count_for(self.min_support, n_transactions)

    def strictly_above(self, freq: int, n_transactions: int) -> bool:
        """``freq > s * N`` compared exactly, before any rounding."""
        if self.min_count is not None:
            return freq > self.min_count
        return Fraction(freq) > exact_fraction(self.min_support) * n_transactions


def as_threshold(thr) -> Threshold:
    """Accept a :class:`Threshold`, a float share or an int count."""
    if isinstance(thr, Threshold):
        return thr
    if isinstance(thr, bool):
        raise TypeError("threshold must be a share, a count or a Threshold")
    if isinstance(thr, int):
        return Threshold(min_count=thr)
    if isinstance(thr, (float, str, Fraction)):
        return Threshold(min_support=thr)
    raise TypeError(f"cannot use {thr!r} as a threshold")
