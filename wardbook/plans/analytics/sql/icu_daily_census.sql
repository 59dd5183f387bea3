SELECT first_careunit AS careunit, midnight::DATE AS census_date,
       count(*) AS stay_count, count(DISTINCT subject_id) AS patient_count
FROM icustays,
     unnest(generate_series(intime::DATE::TIMESTAMP, outtime, INTERVAL 1 DAY)) AS m(midnight)
WHERE intime <= midnight AND midnight < outtime
GROUP BY ALL
