-- Official whole-number load: NULL for sentinels and for anything but a padded integer literal.
SELECT cert_id,
       CASE WHEN occupancy_load IS NULL THEN NULL
            WHEN occupancy_load IN ('0', '8-12', '113 (INSIDE)', '575     = 240 2ND FLOOR; 335 3RD FLOOR') THEN NULL
            WHEN regexp_matches(occupancy_load, '^\s*[+-]?[0-9]+\s*$')
                 THEN TRY_CAST(regexp_extract(occupancy_load, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
            ELSE NULL END AS official_load
FROM occupancy_certs
