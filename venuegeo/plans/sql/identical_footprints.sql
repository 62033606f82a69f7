-- Canonical id (smallest id with an equal footprint) and group size of every building.
SELECT building_id,
       min(building_id) OVER (PARTITION BY geom) AS canonical_id,
       count(*) OVER (PARTITION BY geom) AS n_identical
FROM building_shapes
