-- Every distinct typed label, its cleaned code, usage and whether it is already canonical.
WITH labels AS (
    SELECT DISTINCT label FROM specimen_readings WHERE label IS NOT NULL
), codes AS (
    SELECT l.label, t.taxon_code
    FROM labels l LEFT JOIN taxa t
      ON regexp_replace(lower(trim(nfc_normalize(l.label), ' ' || chr(160) || chr(9) || chr(10) || chr(13))),
                        '[ _]+', '-', 'g') = t.taxon_code
)
SELECT r.label, k.taxon_code, count(*) AS n, coalesce(r.label = k.taxon_code, false) AS is_canonical
FROM specimen_readings r JOIN codes k ON r.label = k.label GROUP BY r.label, k.taxon_code
