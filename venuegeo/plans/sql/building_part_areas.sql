-- Planar Mercator area of every polygon part: shell area minus hole areas (shoelace, last vertex joined to first).
WITH parts AS (
    SELECT building_id, p.i - 1 AS part_index, p.part
    FROM building_shapes, unnest(list_zip(generate_series(1, len(geom)), geom)) AS t(p0)
    CROSS JOIN LATERAL (SELECT p0[1] AS i, p0[2] AS part) AS p
), rings AS (
    SELECT building_id, part_index, len(part) AS n_rings, r.j AS ring_index, r.ring
    FROM parts CROSS JOIN LATERAL (
        SELECT q[1] AS j, q[2] AS ring FROM unnest(list_zip(generate_series(1, len(part)), part)) AS u(q)) AS r
), verts AS (
    SELECT building_id, part_index, n_rings, ring_index,
           6378137.0 * radians(v.pt.x) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(v.pt.y) / 2)) AS y, v.k
    FROM rings CROSS JOIN LATERAL (
        SELECT w[1] AS k, w[2] AS pt FROM unnest(list_zip(generate_series(1, len(ring)), ring)) AS z(w)) AS v
), terms AS (
    SELECT building_id, part_index, n_rings, ring_index,
           (x - first_value(x) OVER r) * (lead(y, 1, NULL) OVER r2 - first_value(y) OVER r)
         - (lead(x, 1, NULL) OVER r2 - first_value(x) OVER r) * (y - first_value(y) OVER r) AS t,
           k
    FROM verts
    WINDOW r AS (PARTITION BY building_id, part_index, ring_index ORDER BY k
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
           r2 AS (PARTITION BY building_id, part_index, ring_index ORDER BY k)
), ring_areas AS (
    SELECT building_id, part_index, n_rings, ring_index, abs(sum(coalesce(t, 0.0))) / 2 AS a
    FROM terms GROUP BY building_id, part_index, n_rings, ring_index
)
SELECT building_id, CAST(part_index AS INTEGER) AS part_index, CAST(n_rings AS INTEGER) AS n_rings,
       sum(CASE WHEN ring_index = 1 THEN a ELSE -a END) AS area
FROM ring_areas GROUP BY building_id, part_index, n_rings
