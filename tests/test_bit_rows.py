import numpy as np
import pytest

from sitewatch.functions.bit_rows import (
    init_counters,
    keep_leading_bits,
    add_and_check_overflow,
    pack_bits,
    find_set_bits,
)


@pytest.mark.parametrize("count", [1, 2, 7, 8, 33, 300])
@pytest.mark.parametrize("width", [1, 64, 131])
def test_packed_counters_overflow_when_sum_reaches_threshold(count, width):
    rng = np.random.default_rng(count)
    flags = rng.random((count, 9, width)) < rng.random((9, width))
    thresholds = np.maximum(flags.sum(axis=0) + rng.integers(-1, 2, (9, width)), 0)
    overflowed = add_and_check_overflow(
        init_counters(thresholds, (count + 1).bit_length()), iter(pack_bits(flags))
    )
    assert np.array_equal(
        find_set_bits(overflowed), np.nonzero(flags.sum(axis=0) >= thresholds)
    )


@pytest.mark.parametrize("count", [0, 1, 3, 70])
def test_keep_leading_bits_retains_first_set_bits_with_bounded_excess(count):
    flags = (
        np.random.default_rng(count).random((20, 400))
        < np.linspace(0, 1, 20)[:, None] ** 3
    )
    retained = np.zeros_like(flags)
    ranks = flags.cumsum(axis=1)
    retained[find_set_bits(keep_leading_bits(pack_bits(flags), count))] = True
    assert (retained >= (flags & (ranks <= count))).all()
    assert (retained <= (flags & (ranks < 2 * count))).all()
