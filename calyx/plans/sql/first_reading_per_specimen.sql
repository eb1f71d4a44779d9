-- Each specimen's earliest current reading and its number of current readings.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
)
SELECT specimen_id, reading_id, measured_at, sepal_length, sepal_width, petal_length, petal_width, n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY measured_at, reading_id) AS rn,
        count(*) OVER (PARTITION BY specimen_id) AS n_readings FROM cur)
WHERE rn = 1
