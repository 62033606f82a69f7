-- Coordinate requests whose trimmed lat and lon are decimal numbers in range.
WITH t AS (
    SELECT id, regexp_replace(lat, '^\s+|\s+$', '', 'g') AS lat_t, regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lon_t
    FROM coord_requests
), v AS (
    SELECT id, CAST(lat_t AS DOUBLE) AS lat, CAST(lon_t AS DOUBLE) AS lon FROM t
    WHERE regexp_matches(lat_t, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
      AND regexp_matches(lon_t, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
)
SELECT id, lat, lon FROM v WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
