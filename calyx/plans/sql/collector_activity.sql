-- Per collector: specimens, sites, collection span and current readings of their specimens.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), readings AS (
    SELECT s.collector, count(*) AS n FROM cur c JOIN specimens s ON c.specimen_id = s.specimen_id GROUP BY 1
)
SELECT s.collector, count(*) AS n_specimens, count(DISTINCT s.site_id) AS n_sites,
    min(s.collected_at) AS first_collected, max(s.collected_at) AS last_collected,
    coalesce(any_value(r.n), 0) AS n_readings
FROM specimens s LEFT JOIN readings r ON s.collector = r.collector GROUP BY s.collector
