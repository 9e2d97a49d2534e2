WITH last_filed AS (
    SELECT company_key, max(filing_date) AS last_filing_date
    FROM _merge_rows
    WHERE filing_date <= DATE '2025-03-17'
    GROUP BY ALL
)
SELECT company_key, entity_current_legal_name, last_filing_date,
    (coalesce(last_filing_date, incorporation_date) + INTERVAL 21 MONTH)::DATE AS due_date,
    (DATE '2025-03-17' - due_date)::INT AS days_overdue
FROM unique_register LEFT JOIN last_filed USING (company_key)
WHERE lower(company_status) = 'active' AND days_overdue > 0
