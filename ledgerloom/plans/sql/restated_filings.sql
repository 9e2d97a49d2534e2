WITH arrivals AS (
    SELECT company_key, filing_date, max(arrival_seq) AS arrival_seq FROM _incoming GROUP BY ALL
)
SELECT company_key, filing_date, s.amount_name, f.filing_seq, a.arrival_seq,
    s.amount AS stored_amount, i.amount AS incoming_amount
FROM _last_versions f JOIN arrivals a USING (company_key, filing_date)
JOIN _amounts s ON s.filing_seq = f.filing_seq
JOIN _amounts i ON i.arrival_seq = a.arrival_seq AND i.amount_name = s.amount_name
WHERE s.amount IS DISTINCT FROM i.amount AND s.amount_name NOT IN (
    'average_number_employees_during_period', 'creditors_due_after_one_year', 'profit_loss_account_reserve',
    'turnover_gross_operating_revenue', 'profit_loss_for_period'
)
