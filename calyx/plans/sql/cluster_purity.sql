-- Majority cleaned taxon and purity per cluster of the clustering from saved model 101.
WITH RECURSIVE cur AS (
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
    SELECT reading_id, label,
        CASE WHEN sd0 = 0 THEN 0.0 ELSE (sepal_length - mn0) / sd0 END AS x0,
        CASE WHEN sd1 = 0 THEN 0.0 ELSE (sepal_width - mn1) / sd1 END AS x1,
        CASE WHEN sd2 = 0 THEN 0.0 ELSE (petal_length - mn2) / sd2 END AS x2,
        CASE WHEN sd3 = 0 THEN 0.0 ELSE (petal_width - mn3) / sd3 END AS x3
    FROM valid, s
), start AS (
    SELECT cluster,
        CASE WHEN sd0 = 0 THEN 0.0 ELSE (sepal_length - mn0) / sd0 END AS c0,
        CASE WHEN sd1 = 0 THEN 0.0 ELSE (sepal_width - mn1) / sd1 END AS c1,
        CASE WHEN sd2 = 0 THEN 0.0 ELSE (petal_length - mn2) / sd2 END AS c2,
        CASE WHEN sd3 = 0 THEN 0.0 ELSE (petal_width - mn3) / sd3 END AS c3
    FROM centre_sets, s WHERE model_id = 101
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
), labels AS (
    SELECT DISTINCT label FROM specimen_readings WHERE label IS NOT NULL
), codes AS (
    SELECT l.label, t.taxon_code
    FROM labels l LEFT JOIN taxa t
      ON regexp_replace(lower(trim(nfc_normalize(l.label), ' ' || chr(160) || chr(9) || chr(10) || chr(13))),
                        '[ _]+', '-', 'g') = t.taxon_code
), coded AS (
    SELECT a.cluster, k.taxon_code, count(*) AS n
    FROM assigned a JOIN codes k ON a.label = k.label WHERE k.taxon_code IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY cluster) AS total,
        row_number() OVER (PARTITION BY cluster ORDER BY n DESC, taxon_code) AS rn FROM coded
)
SELECT cluster, CAST(total AS BIGINT) AS n, taxon_code AS top_label, n AS top_n, n / total AS purity FROM ranked WHERE rn = 1
