-- Valid current readings with their canonical label.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), labels AS (
    SELECT DISTINCT label FROM specimen_readings WHERE label IS NOT NULL
), codes AS (
    SELECT l.label, t.taxon_code
    FROM labels l LEFT JOIN taxa t
      ON regexp_replace(lower(trim(nfc_normalize(l.label), ' ' || chr(160) || chr(9) || chr(10) || chr(13))),
                        '[ _]+', '-', 'g') = t.taxon_code
)
SELECT sepal_length, sepal_width, petal_length, petal_width, k.taxon_code AS label
FROM valid v LEFT JOIN codes k ON v.label = k.label
