-- Usable upload rows scaled with (x - min) / sd fitted on valid current readings.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), lines AS (
    SELECT line_id, file_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM reading_lines
), split AS (
    SELECT *, line_no <> 1 AND text <> '' AS is_data,
        list_transform(string_split(text, ';'), lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"')
            AND ends_with(f, '"') THEN substr(f, 2, length(f) - 2) ELSE f END) AS u
    FROM lines
), typed AS (
    SELECT *, len(u) AS n_fields,
        list_transform(u[1:4], lambda f: CASE
            WHEN regexp_full_match(trim(f), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(f) AS DOUBLE)
            WHEN trim(f) = 'NaN' THEN 'NaN'::DOUBLE END) AS v
    FROM split
), parsed AS (
    SELECT line_id, file_id, file_name, line_no, line, is_data, n_fields, v[1] AS sepal_length, v[2] AS sepal_width,
        v[3] AS petal_length, v[4] AS petal_width, CASE WHEN u[5] <> '' THEN u[5] END AS label,
        n_fields <> 5 OR v[1] IS NULL OR v[2] IS NULL OR v[3] IS NULL OR v[4] IS NULL AS bad
    FROM typed
), s AS (
    SELECT min(sepal_length) AS mn0, stddev_samp(sepal_length) AS sd0, min(sepal_width) AS mn1,
        stddev_samp(sepal_width) AS sd1, min(petal_length) AS mn2, stddev_samp(petal_length) AS sd2,
        min(petal_width) AS mn3, stddev_samp(petal_width) AS sd3
    FROM valid
)
SELECT line_id,
    CASE WHEN sd0 = 0 THEN 0.0 ELSE (sepal_length - mn0) / sd0 END AS sepal_length,
    CASE WHEN sd1 = 0 THEN 0.0 ELSE (sepal_width - mn1) / sd1 END AS sepal_width,
    CASE WHEN sd2 = 0 THEN 0.0 ELSE (petal_length - mn2) / sd2 END AS petal_length,
    CASE WHEN sd3 = 0 THEN 0.0 ELSE (petal_width - mn3) / sd3 END AS petal_width
FROM parsed, s
WHERE is_data AND sepal_length > 0 AND NOT isnan(sepal_length) AND sepal_width > 0 AND NOT isnan(sepal_width)
  AND petal_length > 0 AND NOT isnan(petal_length) AND petal_width > 0 AND NOT isnan(petal_width)
