-- One representative bar per exact name; NULL names form one group.
SELECT name, min(ogc_fid) AS ogc_fid, count(*) AS n_rows
FROM bar_points
GROUP BY name
