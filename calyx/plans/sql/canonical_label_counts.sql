-- Current readings per cleaned taxon code.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), labels AS (
    SELECT DISTINCT label FROM specimen_readings WHERE label IS NOT NULL
), codes AS (
    SELECT l.label, t.taxon_code
    FROM labels l LEFT JOIN taxa t
      ON regexp_replace(lower(trim(nfc_normalize(l.label), ' ' || chr(160) || chr(9) || chr(10) || chr(13))),
                        '[ _]+', '-', 'g') = t.taxon_code
)
SELECT k.taxon_code, count(*) AS n FROM cur c LEFT JOIN codes k ON c.label = k.label GROUP BY 1
