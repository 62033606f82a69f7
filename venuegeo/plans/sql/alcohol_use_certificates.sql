-- Certificates whose lower-cased description holds an include term and no exclude term, or is NULL.
SELECT cert_id
FROM occupancy_certs
WHERE description_of_occupancy IS NULL
   OR (regexp_matches(lower(description_of_occupancy),
                      'bar|restaurant|lounge|cocktail|tavern|brewery|hotel|patio|food|historic')
       AND NOT regexp_matches(lower(description_of_occupancy),
                      'residential|coffee|barber|venue|manufacturing|grocery|wholesale|child|market|school|education|classroom|medical|residence|swimming|theater|lodging|transient|university|gallery|salon|studio|office|warehouse'))
