-- Nearest centre of saved model 102 for every distinct valid delivered record.
WITH records AS (
    SELECT DISTINCT reading_id, revision, sepal_length, sepal_width, petal_length, petal_width
    FROM specimen_readings
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
)
SELECT reading_id, revision, c.cluster,
    (r.sepal_length - c.sepal_length) * (r.sepal_length - c.sepal_length)
    + (r.sepal_width - c.sepal_width) * (r.sepal_width - c.sepal_width)
    + (r.petal_length - c.petal_length) * (r.petal_length - c.petal_length)
    + (r.petal_width - c.petal_width) * (r.petal_width - c.petal_width) AS sq_distance
FROM records r JOIN centre_sets c ON c.model_id = 102
QUALIFY row_number() OVER (PARTITION BY reading_id, revision ORDER BY sq_distance, c.cluster) = 1
