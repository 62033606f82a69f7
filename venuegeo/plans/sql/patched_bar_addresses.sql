-- Bar addresses after overrides: the greatest non-NULL override wins; a matched all-NULL set gives NULL.
WITH best AS (
    SELECT osm_id, max(address) AS address FROM address_fixes GROUP BY osm_id
)
SELECT b.ogc_fid, CASE WHEN f.osm_id IS NOT NULL THEN f.address ELSE b.address END AS address
FROM bar_points b LEFT JOIN best f ON b.osm_id = f.osm_id
