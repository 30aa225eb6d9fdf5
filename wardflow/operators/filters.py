"""Row filters the extracts apply before any join.

All are plain predicates, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) and no row that fails them is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dictionary import ALLOWLIST


def charted_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions flagged as having chart data (``has_chartevents_data = 1``)."""
    return admissions.where(F.col("has_chartevents_data") == 1)


def valid_chart_events(chartevents: DataFrame) -> DataFrame:
    """Chart events not marked as errors: ``error = 1`` is dropped, NULL and 0 are kept."""
    return chartevents.where(~F.col("error").eqNullSafe(1))


def valid_notes(noteevents: DataFrame) -> DataFrame:
    """Notes with no error mark at all: only a NULL ``iserror`` is kept (0 is dropped too)."""
    return noteevents.where(F.col("iserror").isNull())


def item_allowlist(chartevents: DataFrame, codes: Iterable[int] = ALLOWLIST) -> DataFrame:
    """Chart events whose item code is on the allowlist of vital-sign and lab codes."""
    listed = ", ".join(str(int(c)) for c in codes)
    return chartevents.where(F.expr(f"itemid IN ({listed})"))
