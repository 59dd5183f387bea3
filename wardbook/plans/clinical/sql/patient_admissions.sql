SELECT *
FROM admissions
WHERE subject_id = 10006
ORDER BY admittime NULLS LAST
