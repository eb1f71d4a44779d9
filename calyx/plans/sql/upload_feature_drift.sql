-- Greatest gap between the cumulative shares of a file's values and of the stored ones, at every value of either.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), stored AS (
    SELECT unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS value
    FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), split AS (
    SELECT file_id, list_transform(string_split(regexp_replace(line, '\r$', ''), ';')[1:4], lambda f: CASE
        WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN trim(substr(f, 2, length(f) - 2)) ELSE trim(f) END) AS u
    FROM reading_lines WHERE line_no <> 1
), typed AS (
    SELECT file_id, list_transform(u, lambda f: CASE
        WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f AS DOUBLE) END) AS v
    FROM split
), uploaded AS (
    SELECT file_id, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature, unnest(v) AS value
    FROM typed WHERE v[1] > 0 AND v[2] > 0 AND v[3] > 0 AND v[4] > 0
), files AS (
    SELECT file_id, feature, count(*) AS n FROM uploaded GROUP BY 1, 2
), points AS (
    SELECT feature, value FROM stored UNION SELECT feature, value FROM uploaded
), stored_share AS (
    SELECT p.feature, p.value, sum(coalesce(s.c, 0)) OVER (PARTITION BY p.feature ORDER BY p.value)
        / nullif(sum(coalesce(s.c, 0)) OVER (PARTITION BY p.feature), 0) AS share
    FROM points p LEFT JOIN (SELECT feature, value, count(*) AS c FROM stored GROUP BY 1, 2) s ON p.feature = s.feature AND p.value = s.value
), file_share AS (
    SELECT f.file_id, f.feature, p.value, f.n, sum(coalesce(u.c, 0)) OVER (PARTITION BY f.file_id, f.feature ORDER BY p.value) / f.n AS share
    FROM files f JOIN points p ON f.feature = p.feature
    LEFT JOIN (SELECT file_id, feature, value, count(*) AS c FROM uploaded GROUP BY 1, 2, 3) u
      ON f.file_id = u.file_id AND f.feature = u.feature AND p.value = u.value
)
SELECT f.file_id, f.feature, max(f.n) AS n, max(abs(f.share - s.share)) AS distance
FROM file_share f JOIN stored_share s ON f.feature = s.feature AND f.value = s.value GROUP BY 1, 2
