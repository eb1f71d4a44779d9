-- n, mean, stddev and extremes per feature over distinct valid records.
WITH records AS (
    SELECT DISTINCT reading_id, revision, sepal_length, sepal_width, petal_length, petal_width
    FROM specimen_readings
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), long AS (
    SELECT 'sepal_length' AS feature, sepal_length AS x FROM records
    UNION ALL SELECT 'sepal_width', sepal_width FROM records
    UNION ALL SELECT 'petal_length', petal_length FROM records
    UNION ALL SELECT 'petal_width', petal_width FROM records
)
SELECT feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM long GROUP BY feature
