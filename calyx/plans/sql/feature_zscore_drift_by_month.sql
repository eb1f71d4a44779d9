-- Per month and curated taxon: mean z-score of each feature against the taxon's overall mean and
-- sample stddev, computed as (month mean - taxon mean) / taxon stddev.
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
), t AS (
    SELECT taxon_code, avg(sepal_length) AS m0, stddev_samp(sepal_length) AS s0, avg(sepal_width) AS m1,
        stddev_samp(sepal_width) AS s1, avg(petal_length) AS m2, stddev_samp(petal_length) AS s2,
        avg(petal_width) AS m3, stddev_samp(petal_width) AS s3
    FROM vt GROUP BY taxon_code
), mo AS (
    SELECT date_trunc('month', measured_at)::DATE AS month, taxon_code, count(*) AS n,
        avg(sepal_length) AS a0, avg(sepal_width) AS a1, avg(petal_length) AS a2, avg(petal_width) AS a3
    FROM vt GROUP BY 1, 2
)
SELECT month, mo.taxon_code, n,
    CASE WHEN s0 > 0 THEN (a0 - m0) / s0 END AS sepal_length,
    CASE WHEN s1 > 0 THEN (a1 - m1) / s1 END AS sepal_width,
    CASE WHEN s2 > 0 THEN (a2 - m2) / s2 END AS petal_length,
    CASE WHEN s3 > 0 THEN (a3 - m3) / s3 END AS petal_width
FROM mo JOIN t ON mo.taxon_code IS NOT DISTINCT FROM t.taxon_code
