-- Stddev of each feature over the repeated readings of a specimen.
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
SELECT specimen_id, count(*) AS n_readings, stddev_samp(sepal_length) AS sd_sepal_length,
    stddev_samp(sepal_width) AS sd_sepal_width, stddev_samp(petal_length) AS sd_petal_length,
    stddev_samp(petal_width) AS sd_petal_width
FROM valid GROUP BY specimen_id HAVING count(*) >= 2
