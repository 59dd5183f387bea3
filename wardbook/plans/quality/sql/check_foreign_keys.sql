WITH counts(child_table, child_column, parent_table, orphans) AS (
    SELECT 'admissions', 'subject_id', 'patients', count(*)
    FROM admissions ANTI JOIN patients USING (subject_id)
    UNION ALL SELECT 'icustays', 'subject_id', 'patients', count(*)
    FROM icustays ANTI JOIN patients USING (subject_id)
    UNION ALL SELECT 'diagnoses_icd', 'subject_id', 'patients', count(*)
    FROM diagnoses_icd ANTI JOIN patients USING (subject_id)
    UNION ALL SELECT 'noteevents', 'subject_id', 'patients', count(*)
    FROM noteevents ANTI JOIN patients USING (subject_id)
    UNION ALL SELECT 'icustays', 'hadm_id', 'admissions', count(*)
    FROM icustays ANTI JOIN admissions USING (hadm_id)
    UNION ALL SELECT 'diagnoses_icd', 'hadm_id', 'admissions', count(*)
    FROM diagnoses_icd ANTI JOIN admissions USING (hadm_id)
    UNION ALL SELECT 'noteevents', 'hadm_id', 'admissions', count(*)
    FROM noteevents ANTI JOIN admissions USING (hadm_id)
    UNION ALL SELECT 'diagnoses_icd', 'icd9_code', 'd_icd_diagnoses', count(icd9_code)
    FROM diagnoses_icd ANTI JOIN d_icd_diagnoses USING (icd9_code)
)
SELECT *, orphans = 0 AS ok FROM counts
