-- Places rows of the 2025 vintage, else the newest landed year from 2020 on.
SELECT * FROM places
WHERE year = (SELECT CASE WHEN bool_or(year = 2025) THEN 2025 ELSE max(year) FILTER (WHERE year BETWEEN 2020 AND 2025) END FROM places)
