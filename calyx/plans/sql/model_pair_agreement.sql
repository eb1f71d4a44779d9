-- Adjusted Rand index between the nearest-centre assignments of every pair of saved models.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), scored AS (
    SELECT v.reading_id, c.model_id, c.cluster,
        (v.sepal_length - c.sepal_length) * (v.sepal_length - c.sepal_length)
        + (v.sepal_width - c.sepal_width) * (v.sepal_width - c.sepal_width)
        + (v.petal_length - c.petal_length) * (v.petal_length - c.petal_length)
        + (v.petal_width - c.petal_width) * (v.petal_width - c.petal_width) AS sq
    FROM valid v JOIN centre_sets c ON true
    QUALIFY row_number() OVER (PARTITION BY v.reading_id, c.model_id ORDER BY sq, c.cluster) = 1
), cells AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.cluster AS ca, b.cluster AS cb, count(*)::DOUBLE AS n
    FROM scored a JOIN scored b ON a.reading_id = b.reading_id AND a.model_id < b.model_id
    GROUP BY 1, 2, 3, 4
), sums AS (
    SELECT model_a, model_b, sum(n) AS total, sum(n * (n - 1) / 2) AS idx FROM cells GROUP BY 1, 2
), sa AS (
    SELECT model_a, model_b, sum(a * (a - 1) / 2) AS sa
    FROM (SELECT model_a, model_b, ca, sum(n) AS a FROM cells GROUP BY 1, 2, 3) GROUP BY 1, 2
), sb AS (
    SELECT model_a, model_b, sum(b * (b - 1) / 2) AS sb
    FROM (SELECT model_a, model_b, cb, sum(n) AS b FROM cells GROUP BY 1, 2, 3) GROUP BY 1, 2
)
SELECT model_a, model_b, CAST(total AS BIGINT) AS n,
    CASE WHEN (sa + sb) / 2 = sa * sb / (total * (total - 1) / 2) THEN NULL
         ELSE (idx - sa * sb / (total * (total - 1) / 2)) / ((sa + sb) / 2 - sa * sb / (total * (total - 1) / 2)) END AS ari
FROM sums JOIN sa USING (model_a, model_b) JOIN sb USING (model_a, model_b)
