"""Classification, range checks, unit conversion and widening of chart events.

Each operator is a single ``select`` of dictionary expressions, so the 33
rule branches and 32 output columns compile into one codegen stage with the
scan; nothing is pivoted or grouped and the row count never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d


def classify_items(events: DataFrame, rules=d.RULES) -> DataFrame:
    """Adds ``var_code``: the variable of the item code, by code alone (no range check)."""
    return events.withColumn("var_code", d.var_code("itemid", rules))


def apply_valid_ranges(events: DataFrame, rules=d.RULES) -> DataFrame:
    """Adds ``var_id``: the variable of the event if its value passes the rule's range test.

    A rejected event keeps its row with a NULL ``var_id``.
    """
    return events.withColumn("var_id", d.var_id("itemid", "valuenum", rules))


def normalize_temperature(events: DataFrame) -> DataFrame:
    """Temperature events (``var_id`` 6) with ``temp`` in degrees Celsius."""
    return (events.where(F.col("var_id") == 6)
            .withColumn("temp", d.celsius(F.col("valuenum"))))


def normalize_fraction(events: DataFrame, var_ids: tuple[int, ...] = (11, 13, 14)) -> DataFrame:
    """fio2, paco2 and sao2 events with ``fraction`` scaled to 0-1 from percentages."""
    return (events.where(F.col("var_id").isin(list(var_ids)))
            .withColumn("fraction", d.fraction(F.col("valuenum"))))


def widen_sparse(events: DataFrame, keep: list[str], rules=d.RULES,
                 var_col: str = "var_id", value_col: str = "valuenum") -> DataFrame:
    """The ``keep`` columns followed by 32 variable columns, at most one filled per row."""
    return events.select(*keep, *d.wide_columns(var_col, value_col, rules))


def classify_by_lookup(events: DataFrame, rules=d.RULES) -> DataFrame:
    """Adds ``var_id``, ``variable`` and the converted ``value`` by joining the dictionary.

    The dictionary is a fixed table of one row per item code, broadcast to
    every task; events of other codes keep their row with NULLs.  Rejected
    values get a NULL ``var_id``, ``variable`` and ``value``.
    """
    table = F.broadcast(d.dictionary_frame(events.sparkSession, rules))
    accepted = d.lookup_accepts(F.col("valuenum"))
    return (events.join(table, "itemid", "left")
            .withColumn("var_id", F.when(accepted, F.col("dict_var_id")))
            .withColumn("variable", F.when(accepted, F.col("dict_column")))
            .withColumn("value", F.when(accepted, d.lookup_value(F.col("valuenum"))))
            .drop(*[c for c in d.DICTIONARY_SCHEMA_COLUMNS if c != "itemid"]))


def long_values(events: DataFrame, keep: list[str], rules=d.RULES) -> DataFrame:
    """One row per event with a filled variable: ``keep``, ``variable`` and ``value``.

    Equivalent to unpivoting the wide form and dropping NULL cells, computed
    from the dictionary lookup without building 32 columns first.
    """
    return (classify_by_lookup(events, rules)
            .where(F.col("value").isNotNull())
            .select(*keep, "variable", "value"))
