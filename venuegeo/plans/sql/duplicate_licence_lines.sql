-- Feature texts stored on more than one line: first line and number of copies.
SELECT min(line_no) AS line_no, count(*) AS n_copies
FROM licence_features
GROUP BY feature
HAVING count(*) > 1
