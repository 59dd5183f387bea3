SELECT this.hadm_id, this.subject_id, later.hadm_id AS next_hadm_id,
       (epoch_us(later.admittime) - epoch_us(this.dischtime)) / 86400e6 AS gap_days,
       (later.admittime <= this.dischtime + INTERVAL 30 DAY) IS TRUE AS readmitted
FROM admissions this
LEFT JOIN admissions later
       ON later.subject_id = this.subject_id
      AND later.hadm_id <> this.hadm_id
      AND later.admittime >= this.dischtime
WHERE this.dischtime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY this.row_id ORDER BY later.admittime, later.hadm_id) = 1
