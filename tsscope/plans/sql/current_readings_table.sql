-- One row per reading: the delivery with the greatest received_at, then file_name.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) AS rn FROM observations)
WHERE rn = 1
