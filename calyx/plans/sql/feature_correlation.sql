-- Pearson matrix of the four features, every ordered pair; NaN for a constant feature.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), pairs AS (
    SELECT a.f AS feature_a, b.f AS feature_b FROM
        (SELECT unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS f) a,
        (SELECT unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS f) b
), wide AS (
    SELECT reading_id, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS f,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS x FROM valid
), joined AS (
    SELECT a.f AS feature_a, b.f AS feature_b, a.x AS xa, b.x AS xb
    FROM wide a JOIN wide b ON a.reading_id = b.reading_id
)
SELECT feature_a, feature_b,
    CASE WHEN feature_a = feature_b THEN 1.0
         WHEN stddev_samp(xa) = 0 OR stddev_samp(xb) = 0 THEN 'NaN'::DOUBLE
         ELSE covar_samp(xa, xb) / (stddev_samp(xa) * stddev_samp(xb)) END AS r
FROM joined GROUP BY feature_a, feature_b
