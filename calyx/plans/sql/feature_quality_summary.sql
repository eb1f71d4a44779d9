-- Per feature over all delivered rows: null, NaN, non-positive and usable counts.
WITH long AS (
    SELECT 'sepal_length' AS feature, sepal_length AS x FROM specimen_readings
    UNION ALL SELECT 'sepal_width', sepal_width FROM specimen_readings
    UNION ALL SELECT 'petal_length', petal_length FROM specimen_readings
    UNION ALL SELECT 'petal_width', petal_width FROM specimen_readings
)
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE x IS NULL) AS n_null,
    count(*) FILTER (WHERE isnan(x)) AS n_nan,
    count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND x <= 0) AS n_nonpositive,
    count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x) AND x > 0) AS n_ok
FROM long GROUP BY feature
