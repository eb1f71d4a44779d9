-- Current readings and distinct specimens per site and curated taxon.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
)
SELECT c.site_id, s.taxon_code, count(*) AS n_readings, count(DISTINCT c.specimen_id) AS n_specimens
FROM cur c LEFT JOIN specimens s ON c.specimen_id = s.specimen_id GROUP BY 1, 2
