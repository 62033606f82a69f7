-- Request locations with exactly one comma and a plain decimal in range on each side, one row per request.
WITH p AS (
    SELECT request_id, requested_at, location,
           regexp_replace(split_part(location, ',', 1), '^\s+|\s+$', '', 'g') AS lon_t,
           regexp_replace(split_part(location, ',', 2), '^\s+|\s+$', '', 'g') AS lat_t
    FROM query_points
    WHERE location IS NOT NULL AND length(location) - length(replace(location, ',', '')) = 1
), v AS (
    SELECT request_id, requested_at, CAST(lon_t AS DOUBLE) AS lon, CAST(lat_t AS DOUBLE) AS lat
    FROM p
    WHERE regexp_matches(lon_t, '^[+-]?[0-9]+(\.[0-9]*)?$') AND regexp_matches(lat_t, '^[+-]?[0-9]+(\.[0-9]*)?$')
)
SELECT DISTINCT request_id, lon, lat, requested_at FROM v
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
