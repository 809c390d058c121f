-- Rubric 16966 for enrolment WUV00000001R0001 in January to March 2024.
SELECT Id, Matricula, "Year", "Month",
       CASE WHEN Matricula IN ('WUV00000001R0001') AND "Year" = 2024 AND "Month" IN (1, 2, 3) THEN '16966' ELSE Rubrica END AS Rubrica
FROM worker_credit
