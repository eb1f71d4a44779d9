-- Count, mean, stddev, extremes and exact median per curated taxon and feature.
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
), long AS (
    SELECT taxon_code, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS x FROM vt
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY taxon_code, feature ORDER BY x) AS rn,
        count(*) OVER (PARTITION BY taxon_code, feature) AS cnt FROM long
)
SELECT taxon_code, feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
    max(x) AS max, max(x) FILTER (WHERE rn = greatest(1, CAST(ceil(0.5 * cnt) AS BIGINT))) AS median
FROM ranked GROUP BY 1, 2
