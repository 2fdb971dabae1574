"""The comparison helper notices values that are off by one."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.compare import assert_same_rows


@pytest.mark.parametrize("a, b", [(5, 6), (100, 101), (5.0, 6.0), (Decimal("0.01"), Decimal("0.02")), ("a", "b"), (0, None)])
def test_different_values_are_noticed(a, b):
    with pytest.raises(AssertionError):
        assert_same_rows([(a,)], [(b,)], ["x"])


def test_floats_may_round_either_way():
    assert_same_rows([(0.13,)], [(0.12,)], ["x"])
