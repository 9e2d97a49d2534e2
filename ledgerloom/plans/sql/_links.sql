-- The pairs of companies that share an officer, in both directions.
SELECT DISTINCT a.company_key, b.company_key AS neighbour
FROM _appointments a JOIN _appointments b ON a.officer = b.officer AND a.company_key <> b.company_key
