-- Valid current readings standardised within their curated taxon.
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
), z AS (
    SELECT reading_id, vt.taxon_code, vt.sepal_length AS x0, vt.sepal_width AS x1, vt.petal_length AS x2,
        vt.petal_width AS x3,
        CASE WHEN s0 > 0 THEN (sepal_length - m0) / s0 END AS z0,
        CASE WHEN s1 > 0 THEN (sepal_width - m1) / s1 END AS z1,
        CASE WHEN s2 > 0 THEN (petal_length - m2) / s2 END AS z2,
        CASE WHEN s3 > 0 THEN (petal_width - m3) / s3 END AS z3
    FROM vt JOIN t ON vt.taxon_code IS NOT DISTINCT FROM t.taxon_code
)
SELECT reading_id, taxon_code, z0 AS sepal_length, z1 AS sepal_width, z2 AS petal_length, z3 AS petal_width FROM z
