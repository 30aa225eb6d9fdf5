"""Reference SQL of the operators, for checking them against an independent engine.

Each constant is one DuckDB query over tables named like the inputs and
returns what the operator of the same name returns, columns in order.  The
test suite runs them; the library never does.
"""

# Microseconds between two timestamps, and two-decimal rounding of days and
# of years of 365.242 days, halves away from zero, in integer arithmetic.
_US = "(epoch_us({b}) - epoch_us({a}))"
DAYS_SQL = ("(sign({d}) * ((abs({d}) + 432000000) // 864000000) / 100.0)")
YEARS_SQL = ("(sign({d}) * ((abs({d}) + 157784544000) // 315569088000) / 100.0)")


def days(a: str, b: str) -> str:
    return DAYS_SQL.format(d=_US.format(a=a, b=b))


def years(a: str, b: str) -> str:
    return YEARS_SQL.format(d=_US.format(a=a, b=b))


# Item codes on the extract's allowlist (the dictionary's codes without 1529, plus 152).
ALLOWLIST_SQL = """51, 52, 74, 152, 185, 186, 189, 190, 211, 442, 443, 455, 456, 615, 618, 646,
676, 678, 770, 773, 776, 778, 780, 781, 786, 788, 791, 806, 807, 811, 813, 814, 816, 818, 821,
825, 828, 829, 834, 851, 860, 861, 1126, 1127, 1162, 1522, 1523, 1525, 1528, 1531, 1532, 1533,
1535, 1542, 1673, 1880, 3420, 3421, 3422, 3495, 3609, 3728, 3737, 3740, 3744, 3745, 3746, 3747,
3750, 3759, 3761, 3792, 3839, 4196, 4200, 4202, 4753, 6701, 6702, 8368, 8387, 8440, 8441, 8517,
8532, 8555, 22561, 220045, 220050, 220051, 220052, 220179, 220180, 220181, 220210, 220228,
220274, 220277, 220545, 220546, 220587, 220602, 220615, 220621, 220635, 220734, 223761, 223762,
223830, 223835, 224690, 224828, 225312, 225624, 225625, 225651, 225664, 225667, 225668, 225690,
226536, 226537, 226540, 227429, 227442, 227443, 227464, 227466, 227468"""

# The variable of each item code, by code alone.
VAR_CODE_CASE_SQL = """CASE
  WHEN itemid IN (211, 220045) THEN 1
  WHEN itemid IN (51, 442, 455, 6701, 220050, 220179) THEN 2
  WHEN itemid IN (8368, 8440, 8441, 8555, 220051, 220180) THEN 3
  WHEN itemid IN (52, 443, 456, 6702, 220052, 220181, 225312) THEN 4
  WHEN itemid IN (615, 618, 220210, 224690) THEN 5
  WHEN itemid IN (678, 223761, 676, 223762) THEN 6
  WHEN itemid IN (646, 220277) THEN 7
  WHEN itemid IN (807, 811, 1529, 3744, 3745, 220621, 225664, 226537) THEN 8
  WHEN itemid IN (74, 776, 3740, 4196, 224828) THEN 9
  WHEN itemid IN (227443) THEN 10
  WHEN itemid IN (185, 186, 189, 190, 3420, 3421, 3422, 8517, 223835) THEN 11
  WHEN itemid IN (780, 860, 1126, 1673, 1880, 3839, 4202, 4753, 8387, 220274, 220734, 223830) THEN 12
  WHEN itemid IN (778) THEN 13
  WHEN itemid IN (834, 3495, 3609, 8532) THEN 14
  WHEN itemid IN (770, 220587) THEN 15
  WHEN itemid IN (781, 1162, 3737, 225624) THEN 16
  WHEN itemid IN (773, 3728, 22561) THEN 17
  WHEN itemid IN (786, 816, 1522, 3746, 225625, 225667) THEN 18
  WHEN itemid IN (788, 1523, 3747, 220602, 226536) THEN 19
  WHEN itemid IN (791, 1525, 3750, 220615) THEN 20
  WHEN itemid IN (225651) THEN 21
  WHEN itemid IN (225690) THEN 22
  WHEN itemid IN (818, 1531, 225668) THEN 23
  WHEN itemid IN (821, 1532, 220635) THEN 24
  WHEN itemid IN (829, 1535, 3792, 227442, 227464) THEN 25
  WHEN itemid IN (851, 227429) THEN 26
  WHEN itemid IN (813, 3761, 220545, 226540) THEN 27
  WHEN itemid IN (814, 3759, 220228) THEN 28
  WHEN itemid IN (825, 1533, 227466) THEN 29
  WHEN itemid IN (861, 1127, 1542, 4200, 220546) THEN 30
  WHEN itemid IN (806, 1528, 227468) THEN 31
  WHEN itemid IN (828) THEN 32
END"""

# The variable of each event after the vital-sign plausibility ranges.
VAR_ID_CASE_SQL = """CASE
  WHEN itemid IN (211, 220045) AND valuenum > 0 AND valuenum < 300 THEN 1
  WHEN itemid IN (51, 442, 455, 6701, 220050, 220179) AND valuenum > 0 AND valuenum < 400 THEN 2
  WHEN itemid IN (8368, 8440, 8441, 8555, 220051, 220180) AND valuenum > 0 AND valuenum < 300 THEN 3
  WHEN itemid IN (52, 443, 456, 6702, 220052, 220181, 225312) AND valuenum > 0 AND valuenum < 300 THEN 4
  WHEN itemid IN (615, 618, 220210, 224690) AND valuenum > 0 AND valuenum < 70 THEN 5
  WHEN itemid IN (678, 223761) AND valuenum > 70 AND valuenum < 120 THEN 6
  WHEN itemid IN (676, 223762) AND valuenum > 10 AND valuenum < 50 THEN 6
  WHEN itemid IN (646, 220277) AND valuenum > 0 AND valuenum <= 100 THEN 7
  WHEN itemid IN (807, 811, 1529, 3744, 3745, 220621, 225664, 226537) AND valuenum > 0 THEN 8
  WHEN itemid IN (678, 223761, 676, 223762, 211, 220045, 51, 442, 455, 6701, 220050, 220179,
                  8368, 8440, 8441, 8555, 220051, 220180, 52, 443, 456, 6702, 220052, 220181,
                  225312, 615, 618, 220210, 224690, 646, 220277, 807, 811, 1529, 3744, 3745,
                  220621, 225664, 226537) THEN NULL
  ELSE """ + VAR_CODE_CASE_SQL + """
END"""

CHARTED_ADMISSIONS_SQL = "SELECT * FROM admissions WHERE has_chartevents_data = 1"

VALID_CHART_EVENTS_SQL = "SELECT * FROM chartevents WHERE error IS DISTINCT FROM 1"

VALID_NOTES_SQL = "SELECT * FROM noteevents WHERE iserror IS NULL"

ITEM_ALLOWLIST_SQL = f"SELECT * FROM chartevents WHERE itemid IN ({ALLOWLIST_SQL})"

JOIN_LATER_STAYS_SQL = """
SELECT ie.icustay_id, a.hadm_id, a.subject_id, a.admittime, ie.intime, ie.outtime
FROM admissions a JOIN icustays ie ON a.hadm_id = ie.hadm_id AND ie.intime > a.admittime"""

JOIN_PERIOD_EVENTS_SQL = """
SELECT ie.icustay_id, a.hadm_id, a.admittime, ie.intime, ce.row_id, ce.itemid, ce.charttime,
       ce.valuenum
FROM admissions a
JOIN icustays ie ON a.hadm_id = ie.hadm_id AND ie.intime > a.admittime
JOIN chartevents ce ON ce.hadm_id = a.hadm_id AND ce.charttime BETWEEN a.admittime AND ie.intime"""

JOIN_PERIOD_NOTES_SQL = """
SELECT ie.icustay_id, a.hadm_id, ne.row_id, ne.charttime, ne.category, ne.description
FROM admissions a
JOIN icustays ie ON a.hadm_id = ie.hadm_id AND ie.intime > a.admittime
JOIN noteevents ne ON ne.hadm_id = a.hadm_id AND ne.charttime BETWEEN a.admittime AND ie.intime"""

JOIN_PATIENTS_SQL = """
SELECT a.hadm_id, a.subject_id, a.admittime, p.dob, p.gender, p.expire_flag
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id"""

JOIN_COHORT_SQL = """
SELECT a.hadm_id, a.subject_id, a.admittime, a.admission_type, a.ethnicity
FROM admissions a JOIN notes_all_adms c ON a.hadm_id = c.hadm_id"""

FLAG_FIRST_STAY_SQL = """
SELECT icustay_id, hadm_id, intime = min(intime) OVER (PARTITION BY hadm_id) AS include_icu
FROM icustays"""

FLAG_FIRST_ADMISSION_SQL = """
SELECT hadm_id, subject_id, admittime = min(admittime) OVER (PARTITION BY subject_id) AS first_adm
FROM admissions"""

READMISSION_GAP_SQL = f"""
SELECT hadm_id, subject_id, {days('prev', 'admittime')} AS gap_days
FROM (SELECT hadm_id, subject_id, admittime,
             lag(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev
      FROM admissions)"""

FLAG_INDEX_ADMISSION_SQL = f"""
SELECT hadm_id, subject_id,
       first_adm OR coalesce({days('prev', 'admittime')} >= 30.0, false) AS include_adm
FROM (SELECT hadm_id, subject_id, admittime,
             admittime = min(admittime) OVER (PARTITION BY subject_id) AS first_adm,
             lag(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev
      FROM admissions)"""

ELAPSED_DAYS_SQL = f"""
SELECT ie.icustay_id, a.hadm_id, {days('a.admittime', 'ie.intime')} AS pre_icu_days
FROM admissions a JOIN icustays ie ON a.hadm_id = ie.hadm_id AND ie.intime > a.admittime"""

ADMISSION_AGE_SQL = f"""
SELECT a.hadm_id, a.subject_id, {years('p.dob', 'a.admittime')} AS admission_age
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id"""

CLASSIFY_ITEMS_SQL = f"SELECT row_id, itemid, valuenum, {VAR_CODE_CASE_SQL} AS var_code FROM chartevents"

APPLY_VALID_RANGES_SQL = f"SELECT row_id, itemid, valuenum, {VAR_ID_CASE_SQL} AS var_id FROM chartevents"

NORMALIZE_TEMPERATURE_SQL = f"""
SELECT row_id, itemid, valuenum,
       CASE WHEN valuenum < 50 THEN valuenum WHEN valuenum > 70 THEN (valuenum - 32) / 1.8 END
         AS temp
FROM ({APPLY_VALID_RANGES_SQL}) WHERE var_id = 6"""

NORMALIZE_FRACTION_SQL = f"""
SELECT row_id, var_id, valuenum,
       CASE WHEN valuenum > 100 THEN 1.0 WHEN valuenum <= 1 THEN valuenum
            WHEN valuenum > 1 THEN valuenum / 100 END AS fraction
FROM ({APPLY_VALID_RANGES_SQL}) WHERE var_id IN (11, 13, 14)"""

ELIGIBILITY_AUDIT_SQL = f"""
WITH stays AS (
  SELECT icustay_id, hadm_id, intime,
         intime = min(intime) OVER (PARTITION BY hadm_id) AS include_icu FROM icustays),
adms AS (
  SELECT hadm_id, subject_id, admittime, has_chartevents_data,
         admittime = min(admittime) OVER (PARTITION BY subject_id) AS first_adm,
         lag(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev
  FROM admissions)
SELECT s.icustay_id, a.hadm_id, a.subject_id, s.include_icu,
       a.first_adm OR coalesce({days('a.prev', 'a.admittime')} >= 30.0, false) AS include_adm,
       {years('p.dob', 'a.admittime')} AS admission_age,
       s.include_icu AND (a.first_adm OR coalesce({days('a.prev', 'a.admittime')} >= 30.0, false))
         AND {years('p.dob', 'a.admittime')} >= 15.0 AS eligible
FROM adms a
JOIN patients p ON a.subject_id = p.subject_id
JOIN stays s ON a.hadm_id = s.hadm_id AND s.intime > a.admittime
WHERE a.has_chartevents_data = 1"""

DEDUPE_CHARTEVENTS_SQL = "SELECT DISTINCT * FROM chartevents"

DEDUPE_NOTEEVENTS_SQL = "SELECT DISTINCT * FROM noteevents"

READ_CHARTEVENTS_SQL = "SELECT * FROM chartevents"

READ_NOTEEVENTS_SQL = "SELECT * FROM noteevents"

ELIGIBLE_ROWS_SQL = f"SELECT * FROM ({ELIGIBILITY_AUDIT_SQL}) WHERE eligible"

READ_ADMISSIONS_SQL = "SELECT * FROM admissions"
