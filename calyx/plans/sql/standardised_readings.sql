-- (x - min) / sd per feature over valid current readings.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), s AS (
    SELECT min(sepal_length) AS mn0, stddev_samp(sepal_length) AS sd0, min(sepal_width) AS mn1,
        stddev_samp(sepal_width) AS sd1, min(petal_length) AS mn2, stddev_samp(petal_length) AS sd2,
        min(petal_width) AS mn3, stddev_samp(petal_width) AS sd3
    FROM valid
), std AS (
    SELECT reading_id, label,
        CASE WHEN sd0 = 0 THEN 0.0 ELSE (sepal_length - mn0) / sd0 END AS sepal_length,
        CASE WHEN sd1 = 0 THEN 0.0 ELSE (sepal_width - mn1) / sd1 END AS sepal_width,
        CASE WHEN sd2 = 0 THEN 0.0 ELSE (petal_length - mn2) / sd2 END AS petal_length,
        CASE WHEN sd3 = 0 THEN 0.0 ELSE (petal_width - mn3) / sd3 END AS petal_width
    FROM valid, s
)
SELECT reading_id, sepal_length, sepal_width, petal_length, petal_width FROM std
