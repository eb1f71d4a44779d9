-- Cleaned field label against the specimen's curated taxon, per instrument, with agreement and share.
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
), counts AS (
    SELECT c.instrument, k.taxon_code AS label_code, s.taxon_code, count(*) AS n
    FROM cur c LEFT JOIN codes k ON c.label = k.label LEFT JOIN specimens s ON c.specimen_id = s.specimen_id
    GROUP BY 1, 2, 3
)
SELECT instrument, label_code, taxon_code, n, label_code = taxon_code AS agrees,
       n / sum(n) OVER (PARTITION BY instrument) AS share
FROM counts
