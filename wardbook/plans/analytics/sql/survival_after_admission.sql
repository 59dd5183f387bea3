WITH firsts AS (
  SELECT * FROM admissions WHERE admittime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) = 1
), followed AS (
  SELECT admission_type, coalesce(dod::DATE <= DATE '2159-12-31', false) AS died,
    (if(died, dod::DATE, DATE '2159-12-31') - admittime::DATE)::INT AS follow_up_days
  FROM patients JOIN firsts USING (subject_id)
), endings AS (
  SELECT admission_type, follow_up_days,
    sum(count(*)) OVER (PARTITION BY admission_type ORDER BY follow_up_days DESC)::BIGINT AS at_risk,
    count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
  FROM followed WHERE follow_up_days >= 0 GROUP BY admission_type, follow_up_days
)
SELECT *, list_reduce(
  list(1 - deaths / at_risk) OVER (PARTITION BY admission_type ORDER BY follow_up_days),
  lambda so_far, share: so_far * share) AS survival
FROM endings
