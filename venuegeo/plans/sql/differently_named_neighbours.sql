-- Brute force: the five nearest bars with a different non-NULL name for every named bar.
WITH b AS (
    SELECT ogc_fid, name, 6378137.0 * radians(geom.x) AS x,
           6378137.0 * ln(tan(pi() / 4 + radians(geom.y) / 2)) AS y
    FROM bar_points WHERE name IS NOT NULL
), pairs AS (
    SELECT a.ogc_fid, c.ogc_fid AS neighbour_ogc_fid, c.name AS cname,
           sqrt(pow(a.x - c.x, 2) + pow(a.y - c.y, 2)) AS distance
    FROM b a JOIN b c ON a.name <> c.name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ogc_fid ORDER BY distance, cname, neighbour_ogc_fid) AS rk
    FROM pairs
)
SELECT ogc_fid, CAST(rk AS INTEGER) AS rank, neighbour_ogc_fid, distance FROM ranked WHERE rk <= 5
