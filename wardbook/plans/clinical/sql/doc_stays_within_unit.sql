SELECT subject_id, gender, dob, stay.first_careunit, stay.last_careunit
FROM patient_docs, unnest(admissions) AS a(admission), unnest(admission.icustays) AS s(stay)
WHERE stay.first_careunit = 'MICU' AND stay.last_careunit = 'MICU'
