"""Years carried in extract file names.

The directory file ``hd2021.csv`` holds year 2021: the four characters before
``.csv``. The scorecard file ``MERGED2018_19_PP.csv`` covers the 2018-19
academic year and is stored as year 2019: the four characters starting 14 from
the end of the name, plus one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslake.functions.values import as_col


def directory_year(name: Column | str) -> Column:
    return F.substring(as_col(name), -8, 4).try_cast("int")


def scorecard_year(name: Column | str) -> Column:
    return F.substring(as_col(name), -14, 4).try_cast("int") + F.lit(1)


def family_year(family: Column | str, name: Column | str) -> Column:
    """Year of a file of either family (``directory`` or ``scorecard``)."""
    return F.when(as_col(family) == "directory", directory_year(name)).when(
        as_col(family) == "scorecard", scorecard_year(name)
    )
