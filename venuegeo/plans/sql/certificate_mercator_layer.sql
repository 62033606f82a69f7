-- Certificates with their point reprojected to spherical Mercator; NULL without a point.
SELECT cert_id, trading_as, occupancy_load,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 6378137.0 * radians(lon) END AS x,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM occupancy_certs
