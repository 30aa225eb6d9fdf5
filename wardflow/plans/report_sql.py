"""Reference SQL of the reports, features and audits, for checking them on DuckDB.

Each constant is one query over tables named like the inputs that returns
what the job of the same name returns.  Queries over an extract read it as a
table named like its job.  The test suite runs them; the library never does.
"""

from wardflow.operators.reference_sql import ALLOWLIST_SQL, VAR_ID_CASE_SQL, days, years

MEASUREMENTS_DOC = "FROM extract_measurements_documented"
NOTES_DOC = "FROM extract_notes_documented"

# Candidate rows of the documented measurement extract before the range check.
DOCUMENTED_ROWS_SQL = f"""
WITH adm_flags AS (
  SELECT hadm_id, subject_id, admittime, has_chartevents_data,
         admittime = min(admittime) OVER (PARTITION BY subject_id) AS first_adm,
         lag(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev
  FROM admissions),
stays AS (
  SELECT hadm_id, intime, intime = min(intime) OVER (PARTITION BY hadm_id) AS include_icu
  FROM icustays)
SELECT a.hadm_id, a.admittime, s.intime, ce.charttime, ce.itemid, ce.valuenum, ce.row_id,
       ce.storetime
FROM adm_flags a
JOIN patients p ON a.subject_id = p.subject_id
JOIN stays s ON s.hadm_id = a.hadm_id AND s.intime > a.admittime
JOIN chartevents ce ON ce.hadm_id = a.hadm_id AND ce.charttime BETWEEN a.admittime AND s.intime
WHERE a.has_chartevents_data = 1 AND s.include_icu
  AND (a.first_adm OR coalesce({days('a.prev', 'a.admittime')} >= 30.0, false))
  AND {years('p.dob', 'a.admittime')} >= 15.0
  AND ce.error IS DISTINCT FROM 1 AND ce.itemid IN ({ALLOWLIST_SQL})"""

MEASUREMENTS_LONG_SQL = f"""
SELECT hadm_id, ce_charttime AS charttime, variable, value
FROM (UNPIVOT ({MEASUREMENTS_DOC}) ON COLUMNS(* EXCLUDE (hadm_id, ce_charttime))
      INTO NAME variable VALUE value)"""

PRE_ICU_WINDOW_LENGTH_SQL = f"""
WITH x AS ({MEASUREMENTS_DOC}),
per AS (
  SELECT hadm_id, count(*) AS event_rows,
         sum((hr IS NOT NULL)::INT + (sbp IS NOT NULL)::INT + (dbp IS NOT NULL)::INT
           + (map IS NOT NULL)::INT + (resp IS NOT NULL)::INT + (temp IS NOT NULL)::INT
           + (spo2 IS NOT NULL)::INT + (glucose IS NOT NULL)::INT
           + (base_excess IS NOT NULL)::INT + (hco3 IS NOT NULL)::INT
           + (fio2 IS NOT NULL)::INT + (ph IS NOT NULL)::INT + (paco2 IS NOT NULL)::INT
           + (sao2 IS NOT NULL)::INT + (ast IS NOT NULL)::INT + (bun IS NOT NULL)::INT
           + (alp IS NOT NULL)::INT + (calcium IS NOT NULL)::INT
           + (chloride IS NOT NULL)::INT + (creatinine IS NOT NULL)::INT
           + (bilirubin_direct IS NOT NULL)::INT + (bilirubin_total IS NOT NULL)::INT
           + (lactic_acid IS NOT NULL)::INT + (magnesium IS NOT NULL)::INT
           + (potassium IS NOT NULL)::INT + (troponin IS NOT NULL)::INT
           + (hematocrit IS NOT NULL)::INT + (hemoglobin IS NOT NULL)::INT
           + (ptt IS NOT NULL)::INT + (wbc IS NOT NULL)::INT + (fibrinogen IS NOT NULL)::INT
           + (platelets IS NOT NULL)::INT)::BIGINT AS filled_values
  FROM x GROUP BY hadm_id),
first_stay AS (SELECT hadm_id, min(intime) AS first_intime FROM icustays GROUP BY hadm_id)
SELECT per.hadm_id, a.admittime, f.first_intime,
       (epoch_us(f.first_intime) - epoch_us(a.admittime)) / 3600000000.0 AS window_hours,
       per.event_rows, per.filled_values
FROM per JOIN admissions a USING (hadm_id) JOIN first_stay f USING (hadm_id)"""

VARIABLE_COVERAGE_SQL = f"""
WITH long AS ({MEASUREMENTS_LONG_SQL}),
names(variable) AS (VALUES ('hr'), ('sbp'), ('dbp'), ('map'), ('resp'), ('temp'), ('spo2'),
  ('glucose'), ('base_excess'), ('hco3'), ('fio2'), ('ph'), ('paco2'), ('sao2'), ('ast'),
  ('bun'), ('alp'), ('calcium'), ('chloride'), ('creatinine'), ('bilirubin_direct'),
  ('bilirubin_total'), ('lactic_acid'), ('magnesium'), ('potassium'), ('troponin'),
  ('hematocrit'), ('hemoglobin'), ('ptt'), ('wbc'), ('fibrinogen'), ('platelets')),
per AS (SELECT variable, count(*) AS filled_rows, count(DISTINCT hadm_id) AS admissions
        FROM long GROUP BY variable),
total AS (SELECT count(DISTINCT hadm_id) AS n FROM ({MEASUREMENTS_DOC}))
SELECT names.variable, coalesce(per.filled_rows, 0) AS filled_rows,
       coalesce(per.admissions, 0) AS admissions,
       CASE WHEN total.n = 0 THEN 0.0 ELSE coalesce(per.admissions, 0) / total.n END
         AS share_of_admissions
FROM names LEFT JOIN per USING (variable), total"""

ADMISSION_VARIABLE_SUMMARY_SQL = f"""
SELECT hadm_id, variable, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS sd_value
FROM ({MEASUREMENTS_LONG_SQL}) GROUP BY hadm_id, variable"""

LAST_VALUE_BEFORE_ICU_SQL = f"""
WITH long AS ({MEASUREMENTS_LONG_SQL}),
last AS (SELECT hadm_id, variable, max(charttime) AS last_time, count(*) AS value_count
         FROM long GROUP BY hadm_id, variable)
SELECT l.hadm_id, l.variable, l.last_time, max(g.value) AS last_value, l.value_count
FROM last l JOIN long g ON g.hadm_id = l.hadm_id AND g.variable = l.variable
                        AND g.charttime = l.last_time
GROUP BY l.hadm_id, l.variable, l.last_time, l.value_count"""

HOURLY_VARIABLE_MEANS_SQL = f"""
SELECT l.hadm_id, l.variable,
       ((epoch_us(l.charttime) - epoch_us(a.admittime)) // 3600000000)::INT AS hour,
       avg(l.value) AS mean_value, count(*) AS n
FROM ({MEASUREMENTS_LONG_SQL}) l JOIN admissions a USING (hadm_id)
GROUP BY 1, 2, 3"""

FORWARD_FILLED_HOURLY_GRID_SQL = f"""
WITH means AS ({HOURLY_VARIABLE_MEANS_SQL}),
spans AS (
  SELECT x.hadm_id,
         ((epoch_us(min(s.intime)) - epoch_us(min(a.admittime))) // 3600000000)::INT AS last_hour
  FROM (SELECT DISTINCT hadm_id FROM ({MEASUREMENTS_DOC})) x
  JOIN admissions a USING (hadm_id) JOIN icustays s USING (hadm_id)
  GROUP BY x.hadm_id),
names AS (SELECT DISTINCT variable FROM (SELECT unnest(['hr', 'sbp', 'dbp', 'map', 'resp',
  'temp', 'spo2', 'glucose', 'base_excess', 'hco3', 'fio2', 'ph', 'paco2', 'sao2', 'ast', 'bun',
  'alp', 'calcium', 'chloride', 'creatinine', 'bilirubin_direct', 'bilirubin_total',
  'lactic_acid', 'magnesium', 'potassium', 'troponin', 'hematocrit', 'hemoglobin', 'ptt', 'wbc',
  'fibrinogen', 'platelets']) AS variable)),
hours AS (SELECT hadm_id, unnest(generate_series(0, last_hour))::INT AS hour FROM spans),
grid AS (SELECT h.hadm_id, h.hour, n.variable FROM hours h, names n)
SELECT g.hadm_id, g.hour, g.variable,
       last_value(m.mean_value IGNORE NULLS) OVER (
         PARTITION BY g.hadm_id, g.variable ORDER BY g.hour
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       m.mean_value IS NOT NULL AS observed
FROM grid g LEFT JOIN means m USING (hadm_id, variable, hour)"""

REJECTED_VALUE_AUDIT_SQL = f"""
WITH r AS (
  SELECT itemid, valuenum,
         CASE WHEN itemid IN (211, 220045) THEN 'hr'
              WHEN itemid IN (51, 442, 455, 6701, 220050, 220179) THEN 'sbp'
              WHEN itemid IN (8368, 8440, 8441, 8555, 220051, 220180) THEN 'dbp'
              WHEN itemid IN (52, 443, 456, 6702, 220052, 220181, 225312) THEN 'map'
              WHEN itemid IN (615, 618, 220210, 224690) THEN 'resp'
              WHEN itemid IN (678, 223761, 676, 223762) THEN 'temp'
              WHEN itemid IN (646, 220277) THEN 'spo2'
              WHEN itemid IN (807, 811, 1529, 3744, 3745, 220621, 225664, 226537) THEN 'glucose'
         END AS variable,
         {VAR_ID_CASE_SQL} AS var_id
  FROM ({DOCUMENTED_ROWS_SQL}))
SELECT variable, itemid, count(*) AS total_rows,
       count(*) FILTER (WHERE var_id IS NULL) AS rejected_rows,
       count(*) FILTER (WHERE var_id IS NULL AND valuenum IS NULL) AS null_value_rows
FROM r WHERE variable IS NOT NULL GROUP BY variable, itemid"""

TEMPERATURE_UNIT_AUDIT_SQL = f"""
WITH r AS (SELECT itemid, valuenum, {VAR_ID_CASE_SQL} AS var_id FROM chartevents
           WHERE itemid IN (676, 678, 223761, 223762))
SELECT itemid, count(*) AS rows, count(*) FILTER (WHERE var_id = 6) AS accepted,
       count(*) FILTER (WHERE var_id = 6 AND valuenum < 50) AS celsius_kept,
       count(*) FILTER (WHERE var_id = 6 AND valuenum > 70) AS fahrenheit_converted,
       count(*) - count(*) FILTER (WHERE var_id = 6) AS rejected
FROM r GROUP BY itemid"""

LATE_EVENT_REPORT_SQL = f"""
WITH adm_flags AS (
  SELECT hadm_id, subject_id, admittime, has_chartevents_data,
         admittime = min(admittime) OVER (PARTITION BY subject_id) AS first_adm,
         lag(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev
  FROM admissions),
stays AS (
  SELECT hadm_id, intime, intime = min(intime) OVER (PARTITION BY hadm_id) AS include_icu
  FROM icustays)
SELECT DISTINCT a.hadm_id, ce.row_id, ce.itemid, ce.charttime, ce.storetime, s.intime,
       (epoch_us(ce.storetime) - epoch_us(s.intime)) / 3600000000.0 AS hours_late
FROM adm_flags a
JOIN patients p ON a.subject_id = p.subject_id
JOIN stays s ON s.hadm_id = a.hadm_id AND s.intime > a.admittime
JOIN chartevents ce ON ce.hadm_id = a.hadm_id AND ce.charttime BETWEEN a.admittime AND s.intime
WHERE a.has_chartevents_data = 1 AND s.include_icu
  AND (a.first_adm OR coalesce({days('a.prev', 'a.admittime')} >= 30.0, false))
  AND {years('p.dob', 'a.admittime')} >= 15.0
  AND ce.itemid IN ({ALLOWLIST_SQL}) AND ce.storetime > s.intime"""

PRE_ICU_NOTE_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS notes, count(DISTINCT hadm_id) AS admissions,
       avg(length(text)) AS mean_chars
FROM ({NOTES_DOC}) GROUP BY category"""

NOTE_TEXT_STATS_SQL = f"""
SELECT hadm_id, ne_charttime, category, length(text)::INT AS chars,
       (length(text) - length(replace(text, chr(10), '')) + 1)::INT AS lines,
       len(regexp_extract_all(text, '[^ \\t\\n\\r\\f\\x0B]+'))::INT AS words,
       len(regexp_extract_all(text, '(?s)\\[\\*\\*.*?\\*\\*\\]'))::INT AS placeholders
FROM (SELECT DISTINCT * FROM ({NOTES_DOC}))"""

NOTES_BEFORE_ICU_BY_HOUR_SQL = f"""
SELECT ((epoch_us(intime) - epoch_us(ne_charttime)) // 3600000000)::INT AS hours_before,
       count(*) AS notes, count(DISTINCT hadm_id) AS admissions
FROM ({NOTES_DOC}) GROUP BY 1"""

READMISSION_OUTCOME_30D_SQL = """
SELECT hadm_id, subject_id, next_hadm_id,
       (epoch_us(next_admittime) - epoch_us(dischtime)) / 86400000000.0 AS days_to_next,
       coalesce((epoch_us(next_admittime) - epoch_us(dischtime)) / 86400000000.0 <= 30, false)
         AS readmitted_30d
FROM (SELECT *, lead(hadm_id) OVER w AS next_hadm_id, lead(admittime) OVER w AS next_admittime
      FROM admissions WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id))
WHERE hospital_expire_flag = 0"""

READMISSION_RATE_BY_TYPE_SQL = f"""
SELECT a.admission_type, count(*) AS admissions,
       count(*) FILTER (WHERE r.readmitted_30d) AS readmitted,
       count(*) FILTER (WHERE r.readmitted_30d) / count(*) AS rate
FROM ({READMISSION_OUTCOME_30D_SQL}) r JOIN admissions a USING (hadm_id)
GROUP BY a.admission_type"""

MORTALITY_BY_AGE_BAND_SQL = f"""
WITH aged AS (
  SELECT a.hospital_expire_flag, p.expire_flag, {years('p.dob', 'a.admittime')} AS age
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id)
SELECT CASE WHEN age >= 90 THEN 90 ELSE (floor(age / 10) * 10)::INT END AS band,
       count(*) AS admissions,
       count(*) FILTER (WHERE hospital_expire_flag = 1) AS died_in_hospital,
       count(*) FILTER (WHERE expire_flag = 1) AS died_ever,
       count(*) FILTER (WHERE hospital_expire_flag = 1) / count(*) AS in_hospital_rate
FROM aged GROUP BY 1"""

COHORT_DEMOGRAPHICS_SUMMARY_SQL = f"""
WITH c AS (
  SELECT p.subject_id, a.ethnicity, {years('p.dob', 'a.admittime')} AS admission_age,
         p.expire_flag,
         nullif(upper(regexp_replace(p.gender, '^\\s+|\\s+$', '', 'g')), '') AS gender
  FROM admissions a JOIN notes_all_adms l ON a.hadm_id = l.hadm_id
  JOIN patients p ON p.subject_id = a.subject_id)
SELECT gender, ethnicity, count(*) AS admissions, count(DISTINCT subject_id) AS patients,
       avg(admission_age) AS mean_age, count(*) FILTER (WHERE expire_flag = 1) AS died
FROM c GROUP BY gender, ethnicity"""

COHORT_LIST_CHECK_SQL = """
SELECT l.hadm_id, count(*) AS times_listed,
       bool_or(a.hadm_id IS NOT NULL) AS known
FROM notes_all_adms l LEFT JOIN (SELECT DISTINCT hadm_id FROM admissions) a USING (hadm_id)
GROUP BY l.hadm_id
HAVING count(*) > 1 OR NOT bool_or(a.hadm_id IS NOT NULL)"""

STORAGE_DELAY_PROFILE_SQL = """
WITH d AS (SELECT itemid, (epoch_us(storetime) - epoch_us(charttime)) / 60000000.0 AS delay
           FROM (SELECT DISTINCT * FROM chartevents)
           WHERE charttime IS NOT NULL AND storetime IS NOT NULL)
SELECT itemid, count(*) AS rows, count(*) FILTER (WHERE delay > 60) AS late_rows,
       max(delay) AS max_delay_minutes, count(*) FILTER (WHERE delay < 0) AS negative_rows
FROM d GROUP BY itemid"""

CAREGIVER_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT * FROM chartevents), n AS (SELECT DISTINCT * FROM noteevents),
rows AS (SELECT cgid, hadm_id, 1 AS is_chart, 0 AS is_note FROM c WHERE cgid IS NOT NULL
         UNION ALL
         SELECT cgid, hadm_id, 0, 1 FROM n WHERE cgid IS NOT NULL)
SELECT cgid, sum(is_chart)::BIGINT AS chart_events, sum(is_note)::BIGINT AS notes,
       count(DISTINCT hadm_id) AS admissions
FROM rows GROUP BY cgid"""

ADMISSIONS_PER_PATIENT_SQL = """
SELECT coalesce(n, 0) AS admissions, count(*) AS patients
FROM patients p LEFT JOIN (SELECT subject_id, count(*) AS n FROM admissions GROUP BY subject_id) a
  USING (subject_id)
GROUP BY 1"""

ICU_STAYS_PER_ADMISSION_SQL = """
WITH s AS (SELECT s.hadm_id, s.intime, a.admittime,
                  min(s.intime) OVER (PARTITION BY s.hadm_id) AS first_intime
           FROM icustays s JOIN admissions a USING (hadm_id)),
per AS (SELECT hadm_id, count(*) AS stays,
               count(*) FILTER (WHERE intime <= admittime) AS early_stays,
               count(*) FILTER (WHERE intime = first_intime) AS tied_first,
               min(intime) AS first_intime
        FROM s GROUP BY hadm_id)
SELECT a.hadm_id, coalesce(stays, 0) AS stays, coalesce(early_stays, 0) AS early_stays,
       coalesce(tied_first, 0) AS tied_first,
       (epoch_us(first_intime) - epoch_us(a.admittime)) / 3600000000.0 AS hours_to_first
FROM admissions a LEFT JOIN per USING (hadm_id)"""

READMISSION_CHAINS_SQL = f"""
WITH g AS (
  SELECT hadm_id, subject_id, admittime,
         {days('lag(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id)', 'admittime')}
           AS gap_days
  FROM admissions),
c AS (
  SELECT *, last_value(CASE WHEN gap_days IS NULL OR gap_days >= 30.0 THEN hadm_id END
                       IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_hadm_id
  FROM g)
SELECT hadm_id, subject_id, chain_hadm_id,
       row_number() OVER (PARTITION BY subject_id, chain_hadm_id ORDER BY admittime, hadm_id)::INT
         AS chain_position,
       count(*) OVER (PARTITION BY subject_id, chain_hadm_id)::INT AS chain_length
FROM c"""

# Walks each patient's admissions one by one, as the definition reads.
INDEX_ADMISSIONS_ANCHORED_SQL = f"""
WITH RECURSIVE ord AS (
  SELECT hadm_id, subject_id, admittime,
         row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS rn
  FROM admissions),
walk AS (
  SELECT subject_id, rn, hadm_id, hadm_id AS anchor, admittime AS anchor_time, true AS is_index
  FROM ord WHERE rn = 1
  UNION ALL
  SELECT o.subject_id, o.rn, o.hadm_id,
         CASE WHEN {days('w.anchor_time', 'o.admittime')} >= 30.0 THEN o.hadm_id ELSE w.anchor END,
         CASE WHEN {days('w.anchor_time', 'o.admittime')} >= 30.0 THEN o.admittime
              ELSE w.anchor_time END,
         {days('w.anchor_time', 'o.admittime')} >= 30.0
  FROM walk w JOIN ord o ON o.subject_id = w.subject_id AND o.rn = w.rn + 1)
SELECT hadm_id, subject_id, anchor AS anchor_hadm_id, is_index FROM walk"""

COMPARE_EXTRACT_MODES_SQL = f"""
WITH a AS (SELECT hadm_id, count(*) AS n FROM extract_measurements
           GROUP BY hadm_id),
d AS (SELECT hadm_id, count(*) AS n FROM ({MEASUREMENTS_DOC}) GROUP BY hadm_id)
SELECT coalesce(a.hadm_id, d.hadm_id) AS hadm_id, coalesce(a.n, 0) AS rows_as_written,
       coalesce(d.n, 0) AS rows_documented
FROM a FULL OUTER JOIN d ON a.hadm_id = d.hadm_id
WHERE coalesce(a.n, 0) <> coalesce(d.n, 0)"""

COHORT_LIST_FROM_NOTES_SQL = f"""
SELECT DISTINCT hadm_id FROM extract_notes"""

PATIENT_GENDER_CLEAN_SQL = """
SELECT subject_id, gender AS gender_raw,
       nullif(upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')), '') AS gender
FROM patients"""

INPUT_QUALITY_REPORT_SQL = """
SELECT 'patients' AS table_name, count(*) AS row_count, count(DISTINCT subject_id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS duplicate_rows,
       0::BIGINT AS orphan_rows FROM patients
UNION ALL
SELECT 'admissions', count(*), count(DISTINCT hadm_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)),
       count(*) FILTER (WHERE subject_id IS NOT NULL
                        AND subject_id NOT IN (SELECT subject_id FROM patients))
FROM admissions
UNION ALL
SELECT 'icustays', count(*), count(DISTINCT icustay_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM icustays)),
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions))
FROM icustays
UNION ALL
SELECT 'chartevents', count(*), count(DISTINCT row_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)),
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions))
FROM chartevents
UNION ALL
SELECT 'noteevents', count(*), count(DISTINCT row_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM noteevents)),
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions))
FROM noteevents
UNION ALL
SELECT 'notes_all_adms', count(*), count(DISTINCT hadm_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notes_all_adms)),
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions))
FROM notes_all_adms"""

