SELECT subject_id, gender, dob, icustay_id,
       first_careunit AS transfer_from, last_careunit AS transfer_to
FROM icustays JOIN patients USING (subject_id)
WHERE first_careunit <> last_careunit
