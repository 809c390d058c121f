-- Exact distinct workers per head office and month (the approximate job must stay within 5%).
SELECT MainEntityCode, "Year", "Month", count(DISTINCT Cpf) AS Workers
FROM worker_credit GROUP BY MainEntityCode, "Year", "Month"
