-- Each valid current reading's four features by position.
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
SELECT reading_id, CAST(generate_subscripts(v, 1) - 1 AS INT) AS position, unnest(v) AS value
FROM (SELECT reading_id, [sepal_length, sepal_width, petal_length, petal_width] AS v FROM valid)
