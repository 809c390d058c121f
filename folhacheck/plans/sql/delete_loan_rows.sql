-- Loan table without enrolment WUV00000001R0001 in January 2024.
SELECT Id, Matricula, "Year", "Month" FROM worker_credit
WHERE NOT coalesce(Matricula = 'WUV00000001R0001' AND "Year" = 2024 AND "Month" = 1, false)
