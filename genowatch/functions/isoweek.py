"""ISO-8601 weeks: year, week number and the week's Monday, both ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_year(d: str | Column) -> Column:
    """ISO week-numbering year (2021-01-03 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO week number, 1..53; weeks start on Monday."""
    return F.weekofyear(_col(d)).cast("int")


def week_monday(d: str | Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(_col(d), "week")


def monday_of_iso_week(year: str | Column, week: str | Column) -> Column:
    """Inverse of (iso_year, iso_week): January 4th is always in week 1, so the
    Monday of week 1 is the Monday of that day's week."""
    week1 = F.trunc(F.make_date(_col(year), F.lit(1), F.lit(4)), "week")
    return F.date_add(week1, ((_col(week) - 1) * 7).cast("int"))


def with_iso_week(df: DataFrame, date_col: str, year_col: str = "date_isoyear",
                  week_col: str = "date_isoweek", monday_col: str | None = None) -> DataFrame:
    """Adds ISO year and week (and optionally the Monday) of ``date_col``."""
    out = df.withColumn(year_col, iso_year(date_col)).withColumn(week_col, iso_week(date_col))
    if monday_col:
        out = out.withColumn(monday_col, week_monday(date_col))
    return out
