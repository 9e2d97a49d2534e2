-- The stored filings and the routed incoming ones, in one table.
SELECT *, 'stored' AS origin, filing_seq AS source_seq FROM _filings
UNION ALL BY NAME
SELECT *, 'incoming' AS origin, arrival_seq AS source_seq FROM _incoming JOIN route_filings USING (arrival_seq)
