"""The shared assert_same_rows helper detects differences in values, row counts and columns."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

EXPECTED = {"id": ["a", "a", None], "value": [0.3, 0.3, None]}


def test_assert_same_rows_ignores_order_and_float_rounding():
    assert_same_rows(
        pa.table({"value": [None, 0.1 + 0.2, 0.3], "id": [None, "a", "a"]}),
        pa.table(EXPECTED),
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"id": ["a", "a ", None]},
        {"id": ["a", "a", ""]},
        {"value": [0.3, 0.300001, None]},
        {"value": [0.3, 0.3, 0.0]},
        {"value": [0.3, 0.3, float("nan")]},
        {"id": ["a", None], "value": [0.3, None]},
        {"id": ["a", None, None], "value": [0.3, None, None]},
        {"extra": [1, 2, 3]},
    ],
)
def test_assert_same_rows_raises_on_mismatch(changes):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(EXPECTED | changes), pa.table(EXPECTED))
