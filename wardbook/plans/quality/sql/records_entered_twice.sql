SELECT 'diagnoses_icd' AS table_name, subject_id, hadm_id,
       min(row_id) AS first_row_id, count(*) AS row_count
FROM diagnoses_icd
GROUP BY subject_id, hadm_id, seq_num, icd9_code
HAVING count(*) > 1
UNION ALL
SELECT 'noteevents', subject_id, hadm_id, min(row_id), count(*)
FROM noteevents
GROUP BY subject_id, hadm_id, chartdate, charttime, storetime, category, description, cgid,
         iserror, text
HAVING count(*) > 1
