-- Exact deciles: the value of rank ceil(p*n), p*n computed in decimal.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), long AS (
    SELECT reading_id, 'sepal_length' AS feature, sepal_length AS x FROM valid
    UNION ALL SELECT reading_id, 'sepal_width', sepal_width FROM valid
    UNION ALL SELECT reading_id, 'petal_length', petal_length FROM valid
    UNION ALL SELECT reading_id, 'petal_width', petal_width FROM valid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS rn,
        count(*) OVER (PARTITION BY feature) AS n
    FROM long
), probs AS (
    SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DECIMAL(2,1)[]) AS p
)
SELECT r.feature, CAST(p.p AS DOUBLE) AS p, r.x AS value
FROM ranked r JOIN probs p ON r.rn = greatest(1, CAST(ceil(p.p * r.n) AS BIGINT))
