-- Squared-distance silhouette of curated taxa in scaled space.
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
), pts AS (
    SELECT reading_id, specimen_id, label,
        CASE WHEN sd0 = 0 THEN 0.0 ELSE (sepal_length - mn0) / sd0 END AS x0,
        CASE WHEN sd1 = 0 THEN 0.0 ELSE (sepal_width - mn1) / sd1 END AS x1,
        CASE WHEN sd2 = 0 THEN 0.0 ELSE (petal_length - mn2) / sd2 END AS x2,
        CASE WHEN sd3 = 0 THEN 0.0 ELSE (petal_width - mn3) / sd3 END AS x3
    FROM valid, s
), tp AS (
    SELECT p.*, sp.taxon_code FROM pts p LEFT JOIN specimens sp ON p.specimen_id = sp.specimen_id
), rows AS (
    SELECT 1 AS g, reading_id AS id, taxon_code AS c, x0, x1, x2, x3 FROM tp WHERE taxon_code IS NOT NULL
), stats AS (
    SELECT g, c, count(*) AS n, avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
        var_pop(x0) + var_pop(x1) + var_pop(x2) + var_pop(x3) AS v
    FROM rows GROUP BY g, c
), dist AS (
    SELECT r.g, r.id, r.c AS own, s.c, s.n,
        (r.x0 - s.m0) * (r.x0 - s.m0) + (r.x1 - s.m1) * (r.x1 - s.m1) + (r.x2 - s.m2) * (r.x2 - s.m2)
            + (r.x3 - s.m3) * (r.x3 - s.m3) + s.v AS d
    FROM rows r JOIN stats s ON r.g IS NOT DISTINCT FROM s.g
), per AS (
    SELECT g, id, max(CASE WHEN c = own AND n > 1 THEN d * n / (n - 1) END) AS a,
        min(CASE WHEN c <> own THEN d END) AS b, count(*) AS k
    FROM dist GROUP BY g, id
), scored_rows AS (
    SELECT g, CASE WHEN k < 2 THEN NULL WHEN a IS NULL THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0
        ELSE (b - a) / greatest(a, b) END AS s
    FROM per
)
SELECT count(*) AS n, avg(s) AS silhouette FROM scored_rows
