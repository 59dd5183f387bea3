SELECT *
FROM patients
WHERE subject_id IN (
    SELECT admissions.subject_id
    FROM admissions JOIN noteevents USING (hadm_id)
    WHERE category = 'Radiology' AND regexp_matches(text, 'chest|Chest|CHEST')
)
