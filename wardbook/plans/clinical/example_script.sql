-- How many patients are on file.
SELECT COUNT(*) as total_patients FROM patients;
