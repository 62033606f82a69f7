-- The five bars nearest (-79.4, 37.075) by Mercator distance truncated to 0.01, ties by name then ogc_fid.
WITH d AS (
    SELECT ogc_fid, name,
           CAST(floor(CAST(sqrt(pow(6378137.0 * radians(geom.x) - 6378137.0 * radians(-79.4), 2)
                + pow(6378137.0 * ln(tan(pi() / 4 + radians(geom.y) / 2))
                      - 6378137.0 * ln(tan(pi() / 4 + radians(37.075) / 2)), 2)) AS DECIMAL(38, 9)) * 100) / 100
                AS DECIMAL(20, 2)) AS distance
    FROM bar_points
)
SELECT CAST(row_number() OVER (ORDER BY distance, name NULLS LAST, ogc_fid) AS INTEGER) AS rank,
       ogc_fid, name, distance
FROM d
ORDER BY distance, name NULLS LAST, ogc_fid
LIMIT 5
