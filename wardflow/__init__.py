"""wardflow: research datasets from hospital records, built as Spark jobs.

The library selects cohorts of adult hospital admissions by first ICU stay
and readmission gap, collects the vital signs, laboratory values and
clinical notes charted between hospital admission and ICU entry, maps raw
item codes onto 32 named variables with range checks and unit conversions,
and stores the results as snapshots that are rebuilt in full on each run.
"""

__version__ = "0.1.0"
