"""Numbers written the Brazilian way: ``-1.234.567,89``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digit groups separated by the thousands mark, optional decimals.
_BR_NUMBER = r"^-?([0-9]{1,3}(\.[0-9]{3})*|[0-9]+)(,[0-9]{1,2})?\z"


def parse_decimal(c: Column, thousands: str = ".", decimal: str = ",",
                  precision: int = 20, scale: int = 2) -> Column:
    """Text measure to ``decimal(precision, scale)``; anything malformed gives NULL."""
    if (thousands, decimal) == (".", ","):
        shape = _BR_NUMBER
    else:
        t, d = "\\" + thousands, "\\" + decimal
        shape = rf"^-?([0-9]{{1,3}}({t}[0-9]{{3}})*|[0-9]+)({d}[0-9]+)?\z"
    plain = F.replace(F.replace(c, F.lit(thousands), F.lit("")), F.lit(decimal), F.lit("."))
    return F.when(c.rlike(shape), plain.try_cast(f"decimal({precision},{scale})"))
