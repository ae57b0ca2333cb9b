"""Code parsing and recoding expressions used to harmonise survey records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text with optional surrounding whitespace and sign.
_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_int_code(c: Column) -> Column:
    """Integer value of a code held as text; anything that is not an integer is NULL."""
    digits = F.regexp_extract(c, _INT_TEXT, 1)
    return F.when(c.isNotNull() & (digits != ""), digits.try_cast("long"))


def parse_grouped_int(c: Column) -> Column:
    """``"12,345"`` to 12345; NULL, or text that is not digits once commas are removed, to NULL."""
    plain = F.regexp_replace(c, ",", "")
    return F.when(plain.rlike("^[0-9]+$"), plain.try_cast("long"))


def imputed_race(race: Column, hispanic: Column) -> Column:
    """Interview race and Hispanic origin to the telephone survey's imputed race code.

    Rules in order: a missing input gives 6 (other); Hispanic origin other than 12
    gives 5 (Hispanic); then race 1 to 1 (White), 2 to 2 (Black), 3 to 4 (American
    Indian), 6, 7, 12 to 3 (Asian), 16, 17 to 6 (other); any other race is NULL.
    """
    return (
        F.when(race.isNull() | hispanic.isNull(), F.lit(6))
        .when(hispanic != 12, F.lit(5))
        .when(race == 1, F.lit(1))
        .when(race == 2, F.lit(2))
        .when(race == 3, F.lit(4))
        .when(race.isin(6, 7, 12), F.lit(3))
        .when(race.isin(16, 17), F.lit(6))
    )


def age_band_5yr(age: Column) -> Column:
    """Age in years to the survey's five-year band code.

    18-24 is 1, 25-29 to 75-79 are 2 to 12, 80-99 is 13; missing, under 18 or
    over 99 is 14 (unknown).
    """
    return (
        F.when(age.between(18, 24), F.lit(1))
        .when(age.between(25, 79), F.floor((age - 25) / 5).cast("int") + 2)
        .when(age.between(80, 99), F.lit(13))
        .otherwise(F.lit(14))
    )


def broad_age_band(code: Column) -> Column:
    """Five-year band code to '18-44' (1-5), '45-64' (6-9) or '65+' (10-13); 14 has no band."""
    return (
        F.when(code.between(1, 5), F.lit("18-44"))
        .when(code.between(6, 9), F.lit("45-64"))
        .when(code.between(10, 13), F.lit("65+"))
    )
