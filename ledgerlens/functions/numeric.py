"""Amount arithmetic and display formatting.

Amounts stay exact decimals through every sum and running sum and become doubles
once, at the end, so results do not depend on how rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEI_PER_ETH = 1e18

# Sums of decimal(38,18) ETH values are narrowed to 37 digits before subtraction:
# decimal(38,18) - decimal(38,18) would otherwise be rounded to 17 decimals.
NET_ETH = T.DecimalType(37, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def eth(amount: Column | str) -> Column:
    """An exact ETH amount (decimal) as double."""
    return _col(amount).cast("double")


def wei_to_eth(amount: Column | str) -> Column:
    """An exact wei amount (decimal(38,0)) as double ETH, scaled once."""
    return _col(amount).cast("double") / F.lit(WEI_PER_ETH)


def net(inflow: Column | str, outflow: Column | str) -> Column:
    """Exact difference of two ETH sums."""
    return _col(inflow).cast(NET_ETH) - _col(outflow).cast(NET_ETH)


def percent_share(part: Column | str, total: Column | str) -> Column:
    """part / total * 100; NULL when the total is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round a double to `digits` decimals, ties to even, on the value times 10^digits.

    Spark's round and bround work on the decimal expansion; scaling and rint
    instead gives the same result as NumPy and pandas rounding.
    """
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def fixed2(x: Column | str) -> Column:
    """A double written with exactly two decimals after half-even rounding."""
    return F.format_string("%.2f", round_half_even(x, 2))


def signed_percent2(x: Column | str) -> Column:
    """A percentage written with one sign and two decimals, such as '+12.50%'."""
    return F.concat(F.format_string("%+.2f", round_half_even(x, 2)), F.lit("%"))
