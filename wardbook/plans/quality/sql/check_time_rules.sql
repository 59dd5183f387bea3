WITH lived AS (
    FROM admissions LEFT JOIN patients USING (subject_id)
), stayed AS (
    FROM icustays LEFT JOIN admissions USING (hadm_id)
)
SELECT 'patients' AS table_name, 'died_before_birth' AS rule,
       count(dod < dob) AS checked, count(*) FILTER (dod < dob) AS violations
FROM patients
UNION ALL
SELECT 'admissions', 'ends_before_start',
       count(dischtime < admittime), count(*) FILTER (dischtime < admittime)
FROM lived
UNION ALL
SELECT 'admissions', 'emergency_ends_before_start',
       count(edouttime < edregtime), count(*) FILTER (edouttime < edregtime)
FROM lived
UNION ALL
SELECT 'admissions', 'starts_before_birth',
       count(admittime < dob), count(*) FILTER (admittime < dob)
FROM lived
UNION ALL
SELECT 'admissions', 'starts_after_death',
       count(dod < admittime), count(*) FILTER (dod::DATE < admittime::DATE)
FROM lived
UNION ALL
SELECT 'icustays', 'ends_before_start',
       count(outtime < intime), count(*) FILTER (outtime < intime)
FROM stayed
UNION ALL
SELECT 'icustays', 'starts_before_admission',
       count(intime < admittime), count(*) FILTER (intime < admittime)
FROM stayed
UNION ALL
SELECT 'icustays', 'ends_after_discharge',
       count(dischtime < outtime), count(*) FILTER (dischtime < outtime)
FROM stayed
UNION ALL
SELECT 'noteevents', 'filed_before_charted',
       count(storetime < charttime), count(*) FILTER (storetime < charttime)
FROM noteevents
