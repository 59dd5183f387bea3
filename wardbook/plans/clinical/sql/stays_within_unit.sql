SELECT subject_id, gender, dob, first_careunit, last_careunit
FROM icustays JOIN patients USING (subject_id)
WHERE first_careunit = 'MICU' AND last_careunit = 'MICU'
