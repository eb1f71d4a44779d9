-- Records delivered more than once.
SELECT reading_id, revision, count(*) AS copies FROM specimen_readings
GROUP BY reading_id, revision HAVING count(*) > 1
