"""Output projection and eligibility filtering of joined extract rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_output(df: DataFrame, columns: Iterable[str | tuple[str, str]]) -> DataFrame:
    """Keeps, orders and renames output columns, dropping every helper column.

    Each entry is a column name, or an (output name, source column) pair.
    """
    cols = [F.col(c) if isinstance(c, str) else F.col(c[1]).alias(c[0]) for c in columns]
    return df.select(*cols)


def eligible_rows(df: DataFrame, min_age: float = 15.0, icu: str = "include_icu",
                  adm: str = "include_adm", age: str = "admission_age") -> DataFrame:
    """Rows of a first stay of an index admission of a patient at least ``min_age``.

    Applied after the flags are computed, never before: an excluded
    admission still counts as a patient's previous admission.
    """
    return df.where(F.col(icu) & F.col(adm) & (F.col(age) >= F.lit(min_age)))
