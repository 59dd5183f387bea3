SELECT DISTINCT subject_id, gender, dob, stay.icustay_id,
       stay.first_careunit AS transfer_from, stay.last_careunit AS transfer_to
FROM patient_docs, unnest(admissions) AS a(admission), unnest(admission.icustays) AS s(stay)
WHERE stay.first_careunit IS DISTINCT FROM stay.last_careunit
