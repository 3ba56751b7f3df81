"""Text rendering of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits after the decimal point in the top-rated report files.
AVERAGE_DECIMALS = 16


def format_average(avg: Column | str) -> Column:
    """Render an average with exactly 16 digits after a '.' point.

    Spark's ``format_string`` uses Java's formatter with a fixed US locale:
    the value's shortest round-tripping decimal, rounded half up or padded
    with zeros (4.1 gives ``4.1000000000000000``, 13/3 gives
    ``4.3333333333333330``), never an exponent, never a decimal comma.
    """
    avg = F.col(avg) if isinstance(avg, str) else avg
    return F.format_string(f"%.{AVERAGE_DECIMALS}f", avg)
