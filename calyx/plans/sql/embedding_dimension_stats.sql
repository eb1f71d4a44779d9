-- Count, mean, stddev and extremes of every embedding position (0-based).
WITH long AS (
    SELECT CAST(generate_subscripts(embedding, 1) - 1 AS INT) AS position,
        CAST(unnest(embedding) AS DOUBLE) AS x
    FROM embeddings WHERE embedding IS NOT NULL
)
SELECT position, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM long GROUP BY position
