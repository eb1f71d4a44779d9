-- Trailing 30-day count and mean petal length per site, for each day with readings.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), days AS (
    SELECT site_id, CAST(measured_at AS DATE) AS day, count(*) AS n, sum(petal_length) AS s
    FROM valid GROUP BY 1, 2
)
SELECT site_id, day,
    CAST(sum(n) OVER w AS BIGINT) AS n_30d, sum(s) OVER w / sum(n) OVER w AS mean_petal_length_30d
FROM days
WINDOW w AS (PARTITION BY site_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
