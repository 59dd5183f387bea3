SELECT subject_id, hadm_id
FROM admissions JOIN patients USING (subject_id)
WHERE hadm_id IN (SELECT hadm_id FROM noteevents WHERE category IN ('Radiology', 'ECG'))
