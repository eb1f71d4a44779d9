-- Readings with several revisions: which features differ between the lowest and highest revision.
WITH hi AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), lo AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision ASC) = 1
), revs AS (
    SELECT reading_id, count(DISTINCT revision) AS revisions, max(revision) AS last_revision
    FROM specimen_readings GROUP BY reading_id HAVING count(DISTINCT revision) > 1
), flags AS (
    SELECT r.reading_id, CAST(r.revisions AS INT) AS revisions, r.last_revision,
        hi.sepal_length IS DISTINCT FROM lo.sepal_length AS changed_sepal_length,
        hi.sepal_width IS DISTINCT FROM lo.sepal_width AS changed_sepal_width,
        hi.petal_length IS DISTINCT FROM lo.petal_length AS changed_petal_length,
        hi.petal_width IS DISTINCT FROM lo.petal_width AS changed_petal_width
    FROM revs r JOIN hi USING (reading_id) JOIN lo USING (reading_id)
)
SELECT *, CAST(changed_sepal_length AS INT) + CAST(changed_sepal_width AS INT)
        + CAST(changed_petal_length AS INT) + CAST(changed_petal_width AS INT) AS n_changed
FROM flags
