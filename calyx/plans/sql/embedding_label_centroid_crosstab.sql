-- Embeddings assigned to the nearest per-label mean vector; true labels against assigned ones.
WITH dim AS (SELECT max(len(embedding)) AS d FROM embeddings),
usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings, dim
    WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = dim.d
      AND list_count(embedding) = len(embedding)
), long AS (
    SELECT vec_id, label, generate_subscripts(v, 1) AS pos, unnest(v) AS x FROM usable
), cent AS (SELECT label AS c, pos, avg(x) AS m FROM long GROUP BY label, pos),
dist AS (
    SELECT l.vec_id, any_value(l.label) AS label, c.c, sum((l.x - c.m) * (l.x - c.m)) AS d
    FROM long l JOIN cent c ON l.pos = c.pos GROUP BY l.vec_id, c.c
)
SELECT label, c AS assigned, count(*) AS n FROM (
    SELECT * FROM dist QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY d, c) = 1)
GROUP BY 1, 2
