"""The three research extracts: pre-ICU measurements, pre-ICU notes, cohort demographics.

Measurements and notes come in two eligibility readings:

``documented``
    The first ICU stay is judged over all stays of the admission, and the
    index admission (the patient's first, or one at least 30 days after the
    previous one) over all admissions.  The flags are computed on the small
    admission and stay tables, the eligible observation periods are formed,
    and only then are events joined into them: one pass over the events.
    An admission is kept with all its events or dropped entirely.

``as_written``
    The flags are judged over the matched event rows only, as a SQL query
    does when its window functions run after its joins and filters.  An
    admission with no matched event is invisible to "first" and "previous";
    the earliest stay is the earliest one that has matched events; and a
    readmission keeps only the first of its rows in the order admittime,
    hadm_id, intime, event time, then the event's own fields (NULLs last),
    because every later row of it sees a gap of 0 days to its own admission.

    Instead of windowing the large joined event rows by patient, the
    as-written reading stores them once, takes each admission's earliest
    matched stay by a plain aggregate, and applies the patient-level windows
    to that one-row-per-admission table.  First admissions then keep their
    stored rows of that stay, and a first row is looked for only in
    qualifying readmissions.  The events are scanned once and never shuffled
    by patient.

The age threshold and the 30-day rule compare two-decimal rounded values,
and the age filter applies after the flags, so an excluded child admission
still counts as the previous admission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.functions.timecalc import age_years, elapsed_days
from wardflow.operators.dedupe import drop_copies
from wardflow.operators.eligibility import (
    MIN_AGE_YEARS,
    MIN_GAP_DAYS,
    flag_first_stay,
    flag_index_admission,
)
from wardflow.operators.filters import (
    charted_admissions,
    item_allowlist,
    valid_chart_events,
    valid_notes,
)
from wardflow.operators.projection import eligible_rows, project_output
from wardflow.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    fits_broadcast,
    join_cohort,
    period_join,
)
from wardflow.sources.snapshots import new_run_folder, read_snapshot, write_snapshot

AS_WRITTEN = "as_written"
DOCUMENTED = "documented"
MODES = (AS_WRITTEN, DOCUMENTED)

MEASUREMENT_KEYS = ("hadm_id", "ce_charttime")
NOTE_COLUMNS = ("hadm_id", "intime", "admittime", "ne_charttime", "category", "description",
                "text")
COHORT_COLUMNS = ("hadm_id", "subject_id", "admission_type", "ethnicity", "admission_age",
                  "gender", "expire_flag")


def order_by_admission(df: DataFrame, *within: str) -> DataFrame:
    """Sorts by ``hadm_id``; ``within`` columns order rows inside an admission.

    The extra keys let the range partitioner split a hot admission over
    several tasks; the result is still sorted by ``hadm_id``.
    """
    return df.orderBy("hadm_id", *within)


def eligible_periods(admissions: DataFrame, icustays: DataFrame, patients: DataFrame,
                     min_age: float = MIN_AGE_YEARS,
                     min_gap_days: float = MIN_GAP_DAYS) -> DataFrame:
    """Observation periods (hadm_id, admittime, intime) of eligible admissions, documented reading.

    One row per first stay (tied first stays give one row each) of a charted
    index admission of an adult, where the stay begins after admission.
    """
    adms = flag_index_admission(
        admissions.select("hadm_id", "subject_id", "admittime", "has_chartevents_data"),
        min_gap_days)
    stays = flag_first_stay(icustays.select("hadm_id", "intime"))
    flagged = (adms.where(F.col("has_chartevents_data") == 1)
               .join(patients.select("subject_id", "dob"), "subject_id")
               .withColumn("admission_age", age_years("dob", "admittime"))
               .join(stays, "hadm_id")
               .where(F.col("intime") > F.col("admittime")))
    return project_output(eligible_rows(flagged, min_age),
                          ["hadm_id", "admittime", "intime"])


def deduplicated_period_rows(admissions: DataFrame, icustays: DataFrame, events: DataFrame,
                             patients: DataFrame, min_age: float = MIN_AGE_YEARS,
                             min_gap_days: float = MIN_GAP_DAYS) -> DataFrame:
    """Events in the eligible periods with repeated deliveries removed, documented reading.

    ``events`` carry ``row_id``, which copies share.  Events of other
    admissions go first, so that only the rest is shuffled by id; then the
    copies go, and what is left is joined with the periods.
    """
    periods = eligible_periods(admissions, icustays, patients, min_age, min_gap_days)
    small = periods_fit_broadcast(icustays)
    eligible = periods.select("hadm_id").distinct()
    unique = drop_copies(events.join(F.broadcast(eligible) if small else eligible, "hadm_id", "left_semi"))
    return period_join(periods, unique, broadcast=small)


def candidate_periods(admissions: DataFrame, icustays: DataFrame,
                      patients: DataFrame) -> DataFrame:
    """Every later stay of a charted admission with a patient, with the admission age."""
    adm = charted_admissions(admissions).select("hadm_id", "subject_id", "admittime")
    return (adm.join(patients.select("subject_id", "dob"), "subject_id")
            .join(icustays.select("hadm_id", "intime"), "hadm_id")
            .where(F.col("intime") > F.col("admittime"))
            .select("hadm_id", "subject_id", "admittime", "intime",
                    age_years("dob", "admittime").alias("admission_age")))


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def periods_fit_broadcast(icustays: DataFrame,
                          max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether observation periods can be broadcast to every event task.

    A period is one ICU stay paired with its admission, and admission and
    patient ids are unique, so there are never more periods than stays: a
    bounded count of the stay table (no joins) decides for every period
    set derived from it.
    """
    return fits_broadcast(icustays.select("hadm_id"), max_rows)


def _as_written_admissions(per_admission: DataFrame, periods: DataFrame,
                           min_age: float) -> DataFrame:
    """Admission-level flags of the as-written reading, over admissions with matched rows.

    ``per_admission`` has one row per admission with matched rows (hadm_id,
    first_intime, ...).  Adds subject_id, admittime, admission_age,
    ``first_adm`` (the patient's earliest such admission) and ``gap_days``
    (since the patient's previous such admission); the age filter applies
    after the windows, as it does in a SQL query whose windows run first.
    """
    info = periods.select("hadm_id", "subject_id", "admittime", "admission_age") \
        .dropDuplicates(["hadm_id"])
    by_patient = Window.partitionBy("subject_id")
    in_order = by_patient.orderBy("admittime", "hadm_id")
    return (per_admission.join(info, "hadm_id")
            .withColumn("first_adm", F.col("admittime") == F.min("admittime").over(by_patient))
            .withColumn("gap_days",
                        elapsed_days(F.lag("admittime").over(in_order), F.col("admittime")))
            .where(F.col("admission_age") >= F.lit(min_age)))


def _as_written_rows(periods: DataFrame, events: DataFrame, event_fields: tuple[str, ...],
                     nullable_fields: tuple[str, ...], min_age: float,
                     min_gap_days: float, small: bool) -> DataFrame:
    """Kept candidate rows (hadm_id, admittime, intime, charttime, *event_fields), as written.

    The candidate rows are written under the checkpoint folder, so that the
    events are read and joined once for the two looks that follow.
    """
    spark = events.sparkSession
    columns = ["hadm_id", "admittime", "intime", "charttime", *event_fields]
    joined = period_join(periods.select("hadm_id", "admittime", "intime"), events, broadcast=small)
    folder = new_run_folder(spark, "period-rows")
    write_snapshot(joined.select(*columns), folder)
    candidates = read_snapshot(spark, folder, like=joined.select(*columns))
    per_admission = candidates.groupBy("hadm_id").agg(F.min("intime").alias("first_intime"))
    admissions = _as_written_admissions(per_admission, periods, min_age)
    kept = admissions.where(F.col("first_adm") | (F.col("gap_days") >= F.lit(min_gap_days))) \
        .select("hadm_id", "first_intime", "first_adm")
    rows = candidates.join(F.broadcast(kept) if small else kept, "hadm_id") \
        .where(F.col("intime") == F.col("first_intime"))
    order = []
    for c in ("charttime", *event_fields):
        order.extend(_nulls_last(c) if c in nullable_fields else [F.col(c)])
    first_rows = (rows.where(~F.col("first_adm")).groupBy("hadm_id")
                  .agg(F.min(F.struct(*order, F.struct(*columns).alias("row"))).alias("first"))
                  .select("first.row.*"))
    return rows.where("first_adm").select(*columns).unionByName(first_rows)


def measurement_events(chartevents: DataFrame, allowlist=d.ALLOWLIST,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Allowlisted, non-error chart events, pruned to the columns the extract uses.

    ``keep`` names further columns to carry along, such as the event id for
    deduplicating the (much smaller) filtered events instead of the table.
    """
    valid = item_allowlist(valid_chart_events(chartevents), allowlist)
    return valid.select(*keep, "hadm_id", "charttime", "itemid", "valuenum")


def note_events(noteevents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Notes without an error mark, pruned to the columns the extract uses."""
    return valid_notes(noteevents).select(*keep, "hadm_id", "charttime", "category",
                                          "description", "text")


def measurement_rows(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                     patients: DataFrame, mode: str = AS_WRITTEN,
                     min_age: float = MIN_AGE_YEARS, min_gap_days: float = MIN_GAP_DAYS,
                     allowlist=d.ALLOWLIST, deduplicate: bool = False) -> DataFrame:
    """Kept (admission, stay, event) rows: hadm_id, admittime, intime, charttime, itemid, valuenum.

    ``deduplicate`` removes repeated deliveries of events (copies sharing
    ``row_id``) before the period join.
    """
    small = periods_fit_broadcast(icustays)
    if mode == DOCUMENTED and deduplicate:
        events = measurement_events(chartevents, allowlist, keep=("row_id",))
        return deduplicated_period_rows(admissions, icustays, events, patients, min_age,
                                        min_gap_days).select(
            "hadm_id", "admittime", "intime", "charttime", "itemid", "valuenum")
    if deduplicate:
        events = drop_copies(measurement_events(chartevents, allowlist, keep=("row_id",)))
    else:
        events = measurement_events(chartevents, allowlist)
    if mode == DOCUMENTED:
        periods = eligible_periods(admissions, icustays, patients, min_age, min_gap_days)
        return period_join(periods, events, broadcast=small).select(
            "hadm_id", "admittime", "intime", "charttime", "itemid", "valuenum")
    if mode == AS_WRITTEN:
        periods = candidate_periods(admissions, icustays, patients)
        return _as_written_rows(periods, events, ("itemid", "valuenum"), ("valuenum",),
                                min_age, min_gap_days, small)
    raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def extract_measurements(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                         patients: DataFrame, mode: str = AS_WRITTEN,
                         min_age: float = MIN_AGE_YEARS, min_gap_days: float = MIN_GAP_DAYS,
                         allowlist=d.ALLOWLIST, rules=d.RULES, ordered: bool = True,
                         deduplicate: bool = False) -> DataFrame:
    """Pre-ICU vitals and labs of eligible adult admissions in wide form.

    One row per kept event and first stay: hadm_id, ce_charttime and the 32
    variable columns, at most one filled.  Rejected values and allowlisted
    codes without a variable leave rows with every variable empty.
    ``deduplicate`` first removes repeated deliveries of events.
    """
    rows = measurement_rows(admissions, icustays, chartevents, patients, mode, min_age,
                            min_gap_days, allowlist, deduplicate)
    # Classify once in its own projection; each wide column then reads var_id.
    classified = rows.select("hadm_id", "charttime", "valuenum",
                             d.var_id("itemid", "valuenum", rules).alias("var_id"))
    wide = classified.select("hadm_id", F.col("charttime").alias("ce_charttime"),
                             *d.wide_columns("var_id", "valuenum", rules))
    return order_by_admission(wide, "ce_charttime") if ordered else wide


def extract_notes(admissions: DataFrame, icustays: DataFrame, noteevents: DataFrame,
                  patients: DataFrame, mode: str = AS_WRITTEN,
                  min_age: float = MIN_AGE_YEARS, min_gap_days: float = MIN_GAP_DAYS,
                  ordered: bool = True, deduplicate: bool = False) -> DataFrame:
    """Clinical notes charted between admission and first ICU entry of eligible admissions.

    Note text passes through unchanged.  ``deduplicate`` removes repeated
    deliveries of notes (copies sharing ``row_id``) before the period join.
    """
    fields = ("category", "description", "text")
    small = periods_fit_broadcast(icustays)
    if deduplicate and mode != DOCUMENTED:
        events = drop_copies(note_events(noteevents, keep=("row_id",)))
    else:
        events = note_events(noteevents, keep=("row_id",) if deduplicate else ())
    if mode == DOCUMENTED and deduplicate:
        rows = deduplicated_period_rows(admissions, icustays, events, patients, min_age,
                                        min_gap_days)
    elif mode == DOCUMENTED:
        periods = eligible_periods(admissions, icustays, patients, min_age, min_gap_days)
        rows = period_join(periods, events, broadcast=small)
    elif mode == AS_WRITTEN:
        periods = candidate_periods(admissions, icustays, patients)
        rows = _as_written_rows(periods, events, fields, fields, min_age, min_gap_days, small)
    else:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    out = project_output(rows, ["hadm_id", "intime", "admittime", ("ne_charttime", "charttime"),
                                *fields])
    return order_by_admission(out, "ne_charttime") if ordered else out


def extract_cohort(admissions: DataFrame, cohort: DataFrame, patients: DataFrame,
                   ordered: bool = True) -> DataFrame:
    """Demographics and age at admission of each listed admission, once per listing.

    No age, ICU or readmission filter; gender and ethnicity pass unchanged.
    """
    listed = join_cohort(admissions, cohort)
    pats = patients.select("subject_id", "dob", "gender", "expire_flag")
    joined = listed.join(pats, "subject_id") \
        .withColumn("admission_age", age_years("dob", "admittime"))
    out = project_output(joined, COHORT_COLUMNS)
    return order_by_admission(out) if ordered else out


def compare_extract_modes(admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                          patients: DataFrame, min_age: float = MIN_AGE_YEARS,
                          min_gap_days: float = MIN_GAP_DAYS) -> DataFrame:
    """Admissions whose measurement row count differs between the two readings.

    Both readings count rows of one join: every later ICU stay of a charted
    admission paired with its events in ``[admittime, intime]``.  The
    documented periods are among those stays (the first stay over all stays,
    when it begins after admission, with its tied stays).  So the events are
    scanned once and counted per (admission, stay entry time), and each
    reading's count per admission is read off those few counts: the rows at
    the first matched entry time for a first admission as written (one row
    for a qualifying readmission), the rows at the first entry time over all
    stays for a documented one.
    """
    periods = candidate_periods(admissions, icustays, patients)
    small = periods_fit_broadcast(icustays)
    pairs = (period_join(periods.select("hadm_id", "admittime", "intime"),
                         measurement_events(chartevents), broadcast=small)
             .groupBy("hadm_id", "intime").agg(F.count(F.lit(1)).alias("n")))
    # At most one first entry time per admission, so no more rows than stays.
    firsts = (eligible_periods(admissions, icustays, patients, min_age, min_gap_days)
              .select("hadm_id", F.col("intime").alias("documented_intime")).distinct())
    counted = pairs.join(F.broadcast(firsts) if small else firsts, "hadm_id", "left")
    per_admission = counted.groupBy("hadm_id").agg(
        F.min("intime").alias("first_intime"),
        F.min(F.struct("intime", "n"))["n"].alias("first_rows"),
        F.sum(F.when(F.col("intime") == F.col("documented_intime"), F.col("n")))
        .alias("documented_rows"))
    # An admission the age filter drops is not documented-eligible either.
    flagged = _as_written_admissions(per_admission, periods, min_age)
    a = (F.when(F.col("first_adm"), F.col("first_rows"))
         .when(F.col("gap_days") >= F.lit(min_gap_days), F.lit(1))
         .otherwise(F.lit(0)).cast("bigint"))
    dd = F.coalesce(F.col("documented_rows"), F.lit(0)).cast("bigint")
    return (flagged.select("hadm_id", a.alias("rows_as_written"), dd.alias("rows_documented"))
            .where(F.col("rows_as_written") != F.col("rows_documented")))


def cohort_list_from_notes(notes_extract: DataFrame) -> DataFrame:
    """The distinct admissions that have at least one note in a notes extract."""
    return notes_extract.select("hadm_id").distinct()
