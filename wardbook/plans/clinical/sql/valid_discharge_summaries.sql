SELECT subject_id, hadm_id, dob
FROM admissions JOIN patients USING (subject_id)
WHERE hadm_id IN (
    SELECT hadm_id
    FROM noteevents
    WHERE category = 'Discharge summary' AND iserror IS DISTINCT FROM 1
)
