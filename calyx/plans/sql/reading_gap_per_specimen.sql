-- Hours since the previous current reading of the same specimen.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
)
SELECT reading_id, specimen_id,
    lag(reading_id) OVER w AS prev_reading_id,
    (epoch_us(measured_at) - epoch_us(lag(measured_at) OVER w)) / 3600000000.0 AS gap_hours
FROM cur WINDOW w AS (PARTITION BY specimen_id ORDER BY measured_at, reading_id)
