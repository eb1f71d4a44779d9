-- Pearson r per curated taxon and unordered feature pair.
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
), pairs AS (
    SELECT * FROM (VALUES ('sepal_length', 'sepal_width', 1, 2), ('sepal_length', 'petal_length', 1, 3),
        ('sepal_length', 'petal_width', 1, 4), ('sepal_width', 'petal_length', 2, 3),
        ('sepal_width', 'petal_width', 2, 4), ('petal_length', 'petal_width', 3, 4)) t(feature_a, feature_b, i, j)
), joined AS (
    SELECT vt.taxon_code, p.feature_a, p.feature_b,
        [sepal_length, sepal_width, petal_length, petal_width][p.i] AS xa,
        [sepal_length, sepal_width, petal_length, petal_width][p.j] AS xb
    FROM vt, pairs p
)
SELECT taxon_code, feature_a, feature_b, count(*) AS n,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN stddev_samp(xa) = 0 OR stddev_samp(xb) = 0 THEN 'NaN'::DOUBLE
         ELSE covar_samp(xa, xb) / (stddev_samp(xa) * stddev_samp(xb)) END AS r
FROM joined GROUP BY 1, 2, 3
