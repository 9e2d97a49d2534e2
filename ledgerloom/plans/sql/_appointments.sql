-- Each company's officers, nominees aside.
SELECT * FROM (SELECT DISTINCT company_key, unnest(officers) AS officer FROM _entries)
WHERE NOT is_blank(officer)
QUALIFY count(*) OVER (PARTITION BY officer) <= 20
