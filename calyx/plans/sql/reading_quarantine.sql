-- Current readings failing validation, with the first failing reason and the failing-feature count.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), checked AS (
    SELECT reading_id, revision,
        CASE WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL
                 THEN 'null_feature'
             WHEN isnan(sepal_length) OR isnan(sepal_width) OR isnan(petal_length) OR isnan(petal_width)
                 THEN 'nan_feature'
             WHEN sepal_length <= 0 OR sepal_width <= 0 OR petal_length <= 0 OR petal_width <= 0
                 THEN 'nonpositive_feature' END AS reason,
        CAST((sepal_length IS NULL OR isnan(sepal_length) OR sepal_length <= 0) AS INT)
          + CAST((sepal_width IS NULL OR isnan(sepal_width) OR sepal_width <= 0) AS INT)
          + CAST((petal_length IS NULL OR isnan(petal_length) OR petal_length <= 0) AS INT)
          + CAST((petal_width IS NULL OR isnan(petal_width) OR petal_width <= 0) AS INT) AS n_bad
    FROM cur
)
SELECT reading_id, revision, reason, CAST(n_bad AS INT) AS n_bad FROM checked WHERE reason IS NOT NULL
