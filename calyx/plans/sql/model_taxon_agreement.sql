-- Adjusted Rand index of each saved model's nearest-centre assignment against the curated taxa.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), rows AS (
    SELECT v.*, s.taxon_code FROM valid v JOIN specimens s ON v.specimen_id = s.specimen_id
    WHERE s.taxon_code IS NOT NULL
), scored AS (
    SELECT r.reading_id, r.taxon_code, c.model_id, c.cluster,
        (r.sepal_length - c.sepal_length) * (r.sepal_length - c.sepal_length)
        + (r.sepal_width - c.sepal_width) * (r.sepal_width - c.sepal_width)
        + (r.petal_length - c.petal_length) * (r.petal_length - c.petal_length)
        + (r.petal_width - c.petal_width) * (r.petal_width - c.petal_width) AS sq
    FROM rows r JOIN centre_sets c ON true
    QUALIFY row_number() OVER (PARTITION BY r.reading_id, c.model_id ORDER BY sq, c.cluster) = 1
), cells AS (
    SELECT model_id, taxon_code, cluster, count(*)::DOUBLE AS n FROM scored GROUP BY 1, 2, 3
), sums AS (
    SELECT model_id, sum(n) AS total, sum(n * (n - 1) / 2) AS idx FROM cells GROUP BY model_id
), sa AS (
    SELECT model_id, sum(a * (a - 1) / 2) AS sa FROM (SELECT model_id, taxon_code, sum(n) AS a FROM cells GROUP BY 1, 2)
    GROUP BY model_id
), sb AS (
    SELECT model_id, sum(b * (b - 1) / 2) AS sb FROM (SELECT model_id, cluster, sum(n) AS b FROM cells GROUP BY 1, 2)
    GROUP BY model_id
)
SELECT model_id, CAST(total AS BIGINT) AS n,
    CASE WHEN (sa + sb) / 2 = sa * sb / (total * (total - 1) / 2) THEN NULL
         ELSE (idx - sa * sb / (total * (total - 1) / 2)) / ((sa + sb) / 2 - sa * sb / (total * (total - 1) / 2)) END AS ari
FROM sums JOIN sa USING (model_id) JOIN sb USING (model_id)
