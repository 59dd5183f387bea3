SELECT note.row_id, note.hadm_id, icustay_id, first_careunit AS careunit
FROM noteevents note
LEFT JOIN icustays stay
       ON stay.hadm_id = note.hadm_id
      AND charttime BETWEEN intime AND coalesce(outtime, 'infinity')
QUALIFY row_number() OVER (PARTITION BY note.row_id ORDER BY intime DESC, icustay_id) = 1
