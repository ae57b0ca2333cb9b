"""Calendar and unit expressions for temperature series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASONS = ("Winter", "Spring", "Summer", "Fall")


def kelvin_to_fahrenheit(k: Column) -> Column:
    """(K - 273.15) * 9 / 5 + 32, evaluated in that order."""
    return (k - 273.15) * 9 / 5 + 32


def season(month: Column) -> Column:
    """12, 1, 2 Winter; 3-5 Spring; 6-8 Summer; anything else (a missing month too) Fall."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def parse_time(c: Column, fmt: str | None = None) -> Column:
    """Report time text to a timestamp without zone."""
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)
