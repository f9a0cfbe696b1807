"""Tables are refused when a declared type could change their values."""

import pytest
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, TimestampNTZType, TimestampType

from vitrina.sources.tables import _castable


@pytest.mark.parametrize("src, dst, fits", [
    (IntegerType(), LongType(), True),
    (LongType(), IntegerType(), False),
    (DecimalType(10, 2), IntegerType(), False),
    (DecimalType(10, 2), DecimalType(12, 2), True),
    (DecimalType(12, 3), DecimalType(12, 2), False),
    (IntegerType(), DecimalType(12, 2), True),
    (LongType(), StringType(), False),
    (TimestampNTZType(), TimestampType(), True),
])
def test_only_widening_casts_are_allowed(src, dst, fits):
    assert _castable(src, dst) is fits
