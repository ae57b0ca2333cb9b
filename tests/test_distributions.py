"""Tail probabilities against closed forms."""

import math

import pytest

from quarry.functions.distributions import chi2_upper_tail, t_two_sided_p


@pytest.mark.parametrize("t", [0.01, 0.5, 2.0, 12.0])
def test_t_closed_forms(t):
    assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-9)
    assert t_two_sided_p(-t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-9)
    # With very many degrees of freedom the distribution is normal.
    assert t_two_sided_p(t, 1e12) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-8)


@pytest.mark.parametrize("x", [0.01, 1.0, 7.5, 80.0])
def test_chi_square_closed_forms(x):
    assert chi2_upper_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)
    assert chi2_upper_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)
    even = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(20))
    assert chi2_upper_tail(x, 40) == pytest.approx(even, rel=1e-9)
