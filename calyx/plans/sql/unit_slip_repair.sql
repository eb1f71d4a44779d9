-- Valid current readings with values of at least 5 times their taxon's median divided by 10.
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
), m AS (
    SELECT taxon_code, quantile_disc(sepal_length, 0.5) AS m0,
        quantile_disc(sepal_width, 0.5) AS m1,
        quantile_disc(petal_length, 0.5) AS m2,
        quantile_disc(petal_width, 0.5) AS m3
    FROM vt GROUP BY taxon_code
)
SELECT reading_id,
    CASE WHEN sepal_length >= 5 * m0 THEN sepal_length / 10 ELSE sepal_length END AS sepal_length,
    CASE WHEN sepal_width >= 5 * m1 THEN sepal_width / 10 ELSE sepal_width END AS sepal_width,
    CASE WHEN petal_length >= 5 * m2 THEN petal_length / 10 ELSE petal_length END AS petal_length,
    CASE WHEN petal_width >= 5 * m3 THEN petal_width / 10 ELSE petal_width END AS petal_width,
    CAST(sepal_length >= 5 * m0 AS INT)
        + CAST(sepal_width >= 5 * m1 AS INT)
        + CAST(petal_length >= 5 * m2 AS INT)
        + CAST(petal_width >= 5 * m3 AS INT) AS n_repaired
FROM vt JOIN m ON vt.taxon_code IS NOT DISTINCT FROM m.taxon_code
