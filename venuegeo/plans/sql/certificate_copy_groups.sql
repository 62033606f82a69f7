-- Certificates equal in every column but cert_id (NULLs equal), one row per group.
SELECT min(cert_id) AS cert_id, count(*) AS n_copies
FROM occupancy_certs
GROUP BY permit_id, address, issue_date, description_of_occupancy, floors_occupied,
         trading_as, occupancy_load, lon, lat, last_edited
