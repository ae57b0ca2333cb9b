"""Writers for the text formats the jobs publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def python_repr_string(c: Column) -> Column:
    """Quote a string as a Python string literal that parses back to the same text.

    Backslashes, single quotes, line feeds and carriage returns are escaped; the
    value is wrapped in single quotes.
    """
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("'"), F.lit("\\'"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def write_pair_lines(df: DataFrame, key: Column, value: Column, path: str, single_file: bool = True) -> None:
    """Write ``('key', value)`` tuple lines as text.

    With ``single_file`` the upstream work stays parallel and only the final
    write runs in one task (``repartition(1)``, not ``coalesce(1)``).
    """
    out = df.select(F.concat(F.lit("("), python_repr_string(key), F.lit(", "), value.cast("string"), F.lit(")")).alias("value"))
    write_lines(out, path, single_file)


def write_lines(df: DataFrame, path: str, single_file: bool = False, order_by: str | None = None) -> None:
    """Write a string column ``value`` as text lines, replacing earlier output.

    A single file is in the order of the column ``order_by`` if one is named; it is sorted
    after the rows have met in one task, since a shuffle keeps no order.
    """
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(order_by)
    df.select("value").write.mode("overwrite").text(path)


def write_header_csv(df: DataFrame, path: str) -> None:
    """Header CSV, replacing earlier output."""
    df.write.mode("overwrite").option("header", "true").csv(path)
