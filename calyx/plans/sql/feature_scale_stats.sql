-- Mean and sample stddev of the min-max scaled features.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), b AS (
    SELECT min(sepal_length) AS mn0, max(sepal_length) AS mx0, min(sepal_width) AS mn1, max(sepal_width) AS mx1,
        min(petal_length) AS mn2, max(petal_length) AS mx2, min(petal_width) AS mn3, max(petal_width) AS mx3
    FROM valid
), scaled AS (
    SELECT reading_id,
        CASE WHEN mx0 = mn0 THEN 0.5 ELSE (sepal_length - mn0) / (mx0 - mn0) END AS sepal_length,
        CASE WHEN mx1 = mn1 THEN 0.5 ELSE (sepal_width - mn1) / (mx1 - mn1) END AS sepal_width,
        CASE WHEN mx2 = mn2 THEN 0.5 ELSE (petal_length - mn2) / (mx2 - mn2) END AS petal_length,
        CASE WHEN mx3 = mn3 THEN 0.5 ELSE (petal_width - mn3) / (mx3 - mn3) END AS petal_width
    FROM valid, b
)
SELECT * FROM (VALUES
    ('sepal_length', (SELECT avg(sepal_length) FROM scaled), (SELECT stddev_samp(sepal_length) FROM scaled)),
    ('sepal_width', (SELECT avg(sepal_width) FROM scaled), (SELECT stddev_samp(sepal_width) FROM scaled)),
    ('petal_length', (SELECT avg(petal_length) FROM scaled), (SELECT stddev_samp(petal_length) FROM scaled)),
    ('petal_width', (SELECT avg(petal_width) FROM scaled), (SELECT stddev_samp(petal_width) FROM scaled))
) t(feature, mean, stddev)
