SELECT hadm_id, subject_id, category, description, text
FROM noteevents
WHERE hadm_id = 104697 AND hadm_id IN (SELECT hadm_id FROM admissions)
