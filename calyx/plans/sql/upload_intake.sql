-- Upload data lines with recovered numbers, the code of their label, and why a line is unusable.
WITH lines AS (
    SELECT line_id, file_id, string_split(regexp_replace(line, '\r$', ''), ';') AS fields FROM reading_lines
    WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''
), split AS (
    SELECT *, list_transform(fields, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
        THEN substr(f, 2, length(f) - 2) ELSE f END) AS u
    FROM lines
), trimmed AS (
    SELECT *, list_transform(u[1:4], lambda f: regexp_replace(regexp_replace(f, '^[\s\x{00A0}]+', ''),
        '[\s\x{00A0}]*(cm)?[\s\x{00A0}]*$', '', 'i')) AS t
    FROM split
), pointed AS (
    SELECT *, list_transform(t, lambda f: CASE WHEN regexp_full_match(f, '[^.,]*,[^.,]*') THEN replace(f, ',', '.') ELSE f END) AS p
    FROM trimmed
), typed AS (
    SELECT *, list_transform(p, lambda f: CASE
        WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f AS DOUBLE)
        WHEN f = 'NaN' THEN 'NaN'::DOUBLE END) AS v
    FROM pointed
)
SELECT line_id, file_id, v[1] AS sepal_length, v[2] AS sepal_width, v[3] AS petal_length, v[4] AS petal_width, x.taxon_code,
    CASE WHEN v[1] IS NULL OR v[2] IS NULL OR v[3] IS NULL OR v[4] IS NULL THEN 'null_feature'
         WHEN isnan(v[1]) OR isnan(v[2]) OR isnan(v[3]) OR isnan(v[4]) THEN 'nan_feature'
         WHEN least(v[1], v[2], v[3], v[4]) <= 0 THEN 'nonpositive_feature' END AS reason
FROM typed LEFT JOIN taxa x
  ON regexp_replace(lower(trim(nfc_normalize(u[5]), ' ' || chr(160) || chr(9) || chr(10) || chr(13))), '[ _]+', '-', 'g') = x.taxon_code
