"""Column expressions for instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_date(instant: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(instant)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))
