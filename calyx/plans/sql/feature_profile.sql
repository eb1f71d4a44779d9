-- Count, mean, stddev, extremes and exact quartiles (rank ceil(p*n)) per feature.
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
    SELECT reading_id, 'sepal_length' AS feature, sepal_length AS x FROM valid
    UNION ALL SELECT reading_id, 'sepal_width', sepal_width FROM valid
    UNION ALL SELECT reading_id, 'petal_length', petal_length FROM valid
    UNION ALL SELECT reading_id, 'petal_width', petal_width FROM valid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS rn,
        count(*) OVER (PARTITION BY feature) AS n
    FROM long
), q AS (
    SELECT feature,
        max(x) FILTER (WHERE rn = greatest(1, CAST(ceil(0.25 * n) AS BIGINT))) AS q1,
        max(x) FILTER (WHERE rn = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS median,
        max(x) FILTER (WHERE rn = greatest(1, CAST(ceil(0.75 * n) AS BIGINT))) AS q3
    FROM ranked GROUP BY feature
)
SELECT l.feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max,
    any_value(q.q1) AS q1, any_value(q.median) AS median, any_value(q.q3) AS q3
FROM long l JOIN q USING (feature) GROUP BY l.feature
