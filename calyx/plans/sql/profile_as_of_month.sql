-- Profile of the valid readings that were current at the end of each month in which something was loaded.
WITH months AS (
    SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS month FROM specimen_readings
), held AS (
    SELECT m.month, r.* FROM months m JOIN specimen_readings r ON r.loaded_at < m.month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m.month, r.reading_id ORDER BY r.revision DESC) = 1
), valid AS (
    SELECT month, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS value
    FROM held
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), asked AS (
    SELECT month, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature FROM months
)
SELECT a.month, a.feature, count(v.value) AS n, avg(v.value) AS mean, stddev_samp(v.value) AS stddev, min(v.value) AS min, max(v.value) AS max
FROM asked a LEFT JOIN valid v ON a.month = v.month AND a.feature = v.feature GROUP BY 1, 2
