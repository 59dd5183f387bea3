WITH added AS (
    SELECT *, intime + to_microseconds((los * 10000)::BIGINT * 8640000) AS moved FROM icustays
)
SELECT icustay_id, los,
       (epoch_us(outtime) - epoch_us(intime)) / 86400e6 AS computed_los,
       CASE WHEN year(moved) BETWEEN 1 AND 9999 THEN moved END AS implied_outtime,
       abs(epoch_us(implied_outtime) - epoch_us(outtime)) <= 8640000 AS consistent
FROM added
