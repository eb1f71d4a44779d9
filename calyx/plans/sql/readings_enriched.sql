-- Every current reading with specimen, site and taxon details.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
)
SELECT c.reading_id, c.specimen_id, s.accession, s.taxon_code, t.common_name, s.collector,
    c.site_id, f.site_name, f.region_code
FROM cur c LEFT JOIN specimens s ON c.specimen_id = s.specimen_id
LEFT JOIN field_sites f ON c.site_id = f.site_id
LEFT JOIN taxa t ON s.taxon_code = t.taxon_code
