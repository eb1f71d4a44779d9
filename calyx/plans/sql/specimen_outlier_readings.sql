-- Readings whose squared distance to their specimen's mean point is beyond median + 5 * MAD of the
-- specimen's distances (by more than 1e-9 relative), for specimens with at least five valid current readings.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), v AS (
    SELECT * FROM cur
    WHERE sepal_length > 0 AND NOT isnan(sepal_length) AND sepal_width > 0 AND NOT isnan(sepal_width)
      AND petal_length > 0 AND NOT isnan(petal_length) AND petal_width > 0 AND NOT isnan(petal_width)
), m AS (
    SELECT specimen_id, count(*) AS n_readings, avg(sepal_length) AS a, avg(sepal_width) AS b,
           avg(petal_length) AS c, avg(petal_width) AS d
    FROM v GROUP BY specimen_id HAVING count(*) >= 5
), s AS (
    SELECT v.reading_id, v.specimen_id, m.n_readings,
           0.0 + (v.sepal_length - m.a) ** 2 + (v.sepal_width - m.b) ** 2
               + (v.petal_length - m.c) ** 2 + (v.petal_width - m.d) ** 2 AS sq_distance
    FROM v JOIN m USING (specimen_id)
), med AS (
    SELECT specimen_id, quantile_disc(sq_distance, 0.5) AS median_sq_distance FROM s GROUP BY specimen_id
), dev AS (
    SELECT s.*, med.median_sq_distance, abs(s.sq_distance - med.median_sq_distance) AS dev
    FROM s JOIN med USING (specimen_id)
), mad AS (
    SELECT specimen_id, quantile_disc(dev, 0.5) AS mad_sq_distance FROM dev GROUP BY specimen_id
)
SELECT reading_id, specimen_id, n_readings, sq_distance, median_sq_distance, mad_sq_distance
FROM dev JOIN mad USING (specimen_id)
WHERE sq_distance - (median_sq_distance + 5 * mad_sq_distance) > 1e-9 * (1 + median_sq_distance + 5 * mad_sq_distance)
