-- The saved searches and filings for which some amount limit does not hold.
SELECT DISTINCT request_id, filing_seq, arrival_seq
FROM _limits JOIN _amounts USING (amount_name)
WHERE NOT coalesce(if(is_min, amount >= bound, amount <= bound), false)
