"""Year matrices: one row per ranked group, one column per year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The matrix columns of the salary panel: year 0 (a missing year, as the
# analytics read it) and the published years 2016 to 2024.
PANEL_YEARS: tuple[int, ...] = (0, *range(2016, 2025))


def year_matrix(history: DataFrame, row_cols: Sequence[str],
                years: Sequence[int] = PANEL_YEARS) -> DataFrame:
    """Pivot ``(row_cols..., year, salary)`` into columns ``y<year>``.

    The year list is explicit, so the pivot needs no extra pass to find its
    values; a group without a row for a year gets NULL there.
    """
    wide = history.groupBy(*row_cols).pivot("year", list(years)).agg(F.first("salary"))
    return wide.select(*row_cols, *[F.col(f"`{y}`").alias(f"y{y}") for y in years])


def pair_label(specialty: str = "specialty", university: str = "university"):
    """``specialty (university)``, the row label of a pair."""
    return F.concat(F.col(specialty), F.lit(" ("), F.col(university), F.lit(")"))
