WITH cohort AS (
  SELECT subject_id, min(admittime)::DATE AS day_0,
    sha256('study1:subject_id:' || subject_id) AS patient_key
  FROM admissions SEMI JOIN patients USING (subject_id)
  GROUP BY subject_id
  HAVING bool_or(hadm_id IN (SELECT hadm_id FROM diagnoses_icd WHERE icd9_code = '4019'))
), stays AS (
  SELECT *, sha256('study1:hadm_id:' || hadm_id) AS admission_key
  FROM admissions JOIN cohort USING (subject_id)
), owners AS (SELECT DISTINCT hadm_id, patient_key, admission_key, day_0 FROM stays)
SELECT 'patients' AS table_name, patient_key, NULL::VARCHAR AS admission_key, NULL::VARCHAR AS stay_key,
  gender, if(year(day_0) - year(dob) > 90, 90, year(day_0) - year(dob))::INT AS age,
  NULL::INT AS start_day, NULL::INT AS end_day, NULL::INT AS seq_num, NULL::VARCHAR AS icd9_code
FROM patients JOIN cohort USING (subject_id)
UNION ALL SELECT 'admissions', patient_key, admission_key, NULL, NULL, NULL,
  (admittime::DATE - day_0)::INT, (dischtime::DATE - day_0)::INT, NULL, NULL
FROM stays
UNION ALL SELECT 'icustays', patient_key, admission_key, sha256('study1:icustay_id:' || icustay_id),
  NULL, NULL, (intime::DATE - day_0)::INT, (outtime::DATE - day_0)::INT, NULL, NULL
FROM icustays JOIN owners USING (hadm_id)
UNION ALL SELECT 'diagnoses_icd', patient_key, admission_key, NULL, NULL, NULL, NULL, NULL,
  seq_num, icd9_code
FROM diagnoses_icd JOIN owners USING (hadm_id)
