-- Nearest curated-taxon mean point in scaled space for each valid current reading.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
), valid AS (
    SELECT * FROM cur
    WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length) AND sepal_length > 0
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width) AND sepal_width > 0
      AND petal_length IS NOT NULL AND NOT isnan(petal_length) AND petal_length > 0
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AND petal_width > 0
), s AS (
    SELECT min(sepal_length) AS mn0, stddev_samp(sepal_length) AS sd0, min(sepal_width) AS mn1,
        stddev_samp(sepal_width) AS sd1, min(petal_length) AS mn2, stddev_samp(petal_length) AS sd2,
        min(petal_width) AS mn3, stddev_samp(petal_width) AS sd3
    FROM valid
), pts AS (
    SELECT reading_id, specimen_id, label,
        CASE WHEN sd0 = 0 THEN 0.0 ELSE (sepal_length - mn0) / sd0 END AS x0,
        CASE WHEN sd1 = 0 THEN 0.0 ELSE (sepal_width - mn1) / sd1 END AS x1,
        CASE WHEN sd2 = 0 THEN 0.0 ELSE (petal_length - mn2) / sd2 END AS x2,
        CASE WHEN sd3 = 0 THEN 0.0 ELSE (petal_width - mn3) / sd3 END AS x3
    FROM valid, s
), tp AS (
    SELECT p.*, sp.taxon_code FROM pts p LEFT JOIN specimens sp ON p.specimen_id = sp.specimen_id
), cent AS (
    SELECT taxon_code AS code, avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3
    FROM tp WHERE taxon_code IS NOT NULL GROUP BY taxon_code
)
SELECT reading_id, taxon_code, code AS predicted FROM (
    SELECT tp.reading_id, tp.taxon_code, cent.code,
        (x0 - m0) * (x0 - m0) + (x1 - m1) * (x1 - m1) + (x2 - m2) * (x2 - m2) + (x3 - m3) * (x3 - m3) AS d
    FROM tp JOIN cent ON true
    QUALIFY row_number() OVER (PARTITION BY tp.reading_id ORDER BY d, cent.code) = 1)
