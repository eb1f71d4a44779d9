-- Lloyd steps in centimetres from the five centres of saved model 102.
WITH RECURSIVE cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), s AS (SELECT 1 AS one), pts AS (
    SELECT reading_id, label, sepal_length AS x0, sepal_width AS x1, petal_length AS x2, petal_width AS x3
    FROM valid
), start AS (
    SELECT cluster, sepal_length AS c0, sepal_width AS c1, petal_length AS c2, petal_width AS c3
    FROM centre_sets WHERE model_id = 102
), steps AS (
    SELECT 0 AS step, cluster, c0, c1, c2, c3, 1e300 AS moved FROM start
    UNION ALL
    SELECT p.step + 1, p.cluster,
        coalesce(m.c0, p.c0), coalesce(m.c1, p.c1), coalesce(m.c2, p.c2), coalesce(m.c3, p.c3),
        max(CASE WHEN m.cluster IS NULL THEN 0.0 ELSE sqrt((m.c0 - p.c0) * (m.c0 - p.c0) + (m.c1 - p.c1) * (m.c1 - p.c1)
            + (m.c2 - p.c2) * (m.c2 - p.c2) + (m.c3 - p.c3) * (m.c3 - p.c3)) END) OVER ()
    FROM steps p LEFT JOIN (
        SELECT cluster, avg(x0) AS c0, avg(x1) AS c1, avg(x2) AS c2, avg(x3) AS c3 FROM (
            SELECT x.*, q.cluster, row_number() OVER (PARTITION BY x.reading_id ORDER BY
                (x.x0 - q.c0) * (x.x0 - q.c0) + (x.x1 - q.c1) * (x.x1 - q.c1)
                + (x.x2 - q.c2) * (x.x2 - q.c2) + (x.x3 - q.c3) * (x.x3 - q.c3), q.cluster) AS rn
            FROM pts x, steps q WHERE q.moved > 1e-4 AND q.step < 20
        ) WHERE rn = 1 GROUP BY cluster
    ) m ON p.cluster = m.cluster
    WHERE p.moved > 1e-4 AND p.step < 20
), final AS (
    SELECT cluster, c0, c1, c2, c3 FROM steps WHERE step = (SELECT max(step) FROM steps)
), assigned AS (
    SELECT x.*, f.cluster,
        (x.x0 - f.c0) * (x.x0 - f.c0) + (x.x1 - f.c1) * (x.x1 - f.c1)
            + (x.x2 - f.c2) * (x.x2 - f.c2) + (x.x3 - f.c3) * (x.x3 - f.c3) AS sq
    FROM pts x, final f
    QUALIFY row_number() OVER (PARTITION BY x.reading_id ORDER BY sq, f.cluster) = 1
)
, sizes AS (SELECT cluster, count(*) AS n FROM assigned GROUP BY cluster)
SELECT f.cluster, f.c0 AS sepal_length, f.c1 AS sepal_width, f.c2 AS petal_length, f.c3 AS petal_width,
    coalesce(z.n, 0) AS n
FROM final f LEFT JOIN sizes z USING (cluster)
