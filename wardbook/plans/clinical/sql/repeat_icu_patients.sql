SELECT subject_id, gender, dob, count(*) AS icu_stay_count
FROM icustays JOIN patients USING (subject_id)
GROUP BY ALL
HAVING icu_stay_count > 1
