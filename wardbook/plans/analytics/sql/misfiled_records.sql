WITH children AS (
    SELECT 'icustays' AS table_name, hadm_id, subject_id FROM icustays
    UNION ALL SELECT 'diagnoses_icd', hadm_id, subject_id FROM diagnoses_icd
    UNION ALL SELECT 'noteevents', hadm_id, subject_id FROM noteevents
)
SELECT table_name, hadm_id, children.subject_id, admissions.subject_id AS admitted_subject_id,
       count(*) AS row_count
FROM children JOIN admissions USING (hadm_id)
WHERE children.subject_id <> admissions.subject_id
GROUP BY ALL
