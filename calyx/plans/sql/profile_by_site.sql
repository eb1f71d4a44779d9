-- Count, mean, stddev and extremes per site and feature.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), long AS (
    SELECT site_id, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS x FROM valid
)
SELECT site_id, feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM long GROUP BY 1, 2
