from fractions import Fraction

import pytest

from itemweave.functions.threshold import Threshold, as_threshold, min_count_for


def test_exact_ceiling_avoids_float_error():
    # 0.14 * 50 is 7.000000000000001 in floating point
    assert min_count_for(0.14, 50) == 7
    assert min_count_for("0.0009", 11773) == 11
    assert min_count_for(Fraction(1, 3), 10) == 4


def test_at_least_one():
    assert min_count_for(0.001, 10) == 1
    assert min_count_for(0.5, 0) == 1


def test_bounds_and_kinds():
    with pytest.raises(ValueError):
        min_count_for(0, 10)
    with pytest.raises(ValueError):
        min_count_for(1.5, 10)
    with pytest.raises(ValueError):
        Threshold(min_support=0.1, min_count=3)
    with pytest.raises(ValueError):
        Threshold(min_count=0)
    assert as_threshold(3).count_for(1000) == 3
    assert as_threshold(0.5).count_for(3) == 2


def test_strict_compare_is_exact():
    t = Threshold(min_support=0.14)
    assert not t.strictly_above(7, 50)
    assert t.strictly_above(8, 50)
