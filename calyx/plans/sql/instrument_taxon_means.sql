-- Mean features per instrument and curated taxon.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), vt AS (
    SELECT v.*, s.taxon_code FROM valid v LEFT JOIN specimens s ON v.specimen_id = s.specimen_id
)
SELECT instrument, taxon_code, count(*) AS n, avg(sepal_length) AS sepal_length,
    avg(sepal_width) AS sepal_width, avg(petal_length) AS petal_length, avg(petal_width) AS petal_width
FROM vt GROUP BY 1, 2
