-- Bars with their point reprojected to spherical Mercator.
SELECT ogc_fid, osm_id, name, address,
       6378137.0 * radians(geom.x) AS x,
       6378137.0 * ln(tan(pi() / 4 + radians(geom.y) / 2)) AS y
FROM bar_points
