-- Monthly share of valid current readings per centre of saved model 101 (raw units).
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
    SELECT v.*, c.model_id, c.cluster,
        (v.sepal_length - c.sepal_length) * (v.sepal_length - c.sepal_length)
        + (v.sepal_width - c.sepal_width) * (v.sepal_width - c.sepal_width)
        + (v.petal_length - c.petal_length) * (v.petal_length - c.petal_length)
        + (v.petal_width - c.petal_width) * (v.petal_width - c.petal_width) AS sq
    FROM valid v JOIN centre_sets c ON true
    QUALIFY row_number() OVER (PARTITION BY v.reading_id, c.model_id ORDER BY sq, c.cluster) = 1
), months AS (
    SELECT CAST(date_trunc('month', measured_at) AS DATE) AS month, count(*) AS total
    FROM scored WHERE model_id = 101 GROUP BY 1
), counts AS (
    SELECT CAST(date_trunc('month', measured_at) AS DATE) AS month, cluster, count(*) AS n
    FROM scored WHERE model_id = 101 GROUP BY 1, 2
)
SELECT m.month, c.cluster, coalesce(n.n, 0) AS n, coalesce(n.n, 0) / m.total AS share
FROM months m JOIN (SELECT cluster FROM centre_sets WHERE model_id = 101) c ON true
LEFT JOIN counts n ON n.month = m.month AND n.cluster = c.cluster
