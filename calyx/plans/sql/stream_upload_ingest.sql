-- Every upload data line typed, with the bad-row flag.
WITH lines AS (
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
)
SELECT line_id, file_id, sepal_length, sepal_width, petal_length, petal_width, label, bad FROM parsed WHERE is_data
