-- Data bounds of each feature and the target range.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
)
SELECT * FROM (VALUES
    ('sepal_length', (SELECT min(sepal_length) FROM valid), (SELECT max(sepal_length) FROM valid)),
    ('sepal_width', (SELECT min(sepal_width) FROM valid), (SELECT max(sepal_width) FROM valid)),
    ('petal_length', (SELECT min(petal_length) FROM valid), (SELECT max(petal_length) FROM valid)),
    ('petal_width', (SELECT min(petal_width) FROM valid), (SELECT max(petal_width) FROM valid))
) t(feature, min, max), (SELECT 0.0::DOUBLE AS lo, 1.0::DOUBLE AS hi)
