SELECT *
FROM patients ANTI JOIN icustays USING (subject_id)
