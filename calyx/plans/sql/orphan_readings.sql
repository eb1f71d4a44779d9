-- Current readings without a specimen, with a site that disagrees with it, or without a site.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), tagged AS (
    SELECT c.reading_id, c.specimen_id, c.site_id,
        CASE WHEN s.specimen_id IS NULL THEN 'no_specimen'
             WHEN s.site_id IS DISTINCT FROM c.site_id THEN 'site_mismatch'
             WHEN f.site_id IS NULL THEN 'no_site' END AS reason
    FROM cur c LEFT JOIN specimens s ON c.specimen_id = s.specimen_id
    LEFT JOIN field_sites f ON c.site_id = f.site_id
)
SELECT * FROM tagged WHERE reason IS NOT NULL
