SELECT subject_id, gender, dob, insurance
FROM admissions JOIN patients USING (subject_id)
WHERE insurance = 'Private'
