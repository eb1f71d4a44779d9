-- Delivered rows, distinct records, distinct readings and valid current readings.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
)
SELECT
    (SELECT count(*) FROM specimen_readings) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT reading_id, revision FROM specimen_readings)) AS n_records,
    (SELECT count(DISTINCT reading_id) FROM specimen_readings) AS n_readings,
    (SELECT count(*) FROM valid) AS n_valid
