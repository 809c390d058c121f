-- Contracts imported more than once in one month.
SELECT Contrato, "Year", "Month", count(*) AS "Rows", count(DISTINCT ValorParcela) AS Amounts,
       min(Id) AS FirstId, max(Id) AS LastId
FROM worker_credit WHERE Contrato IS NOT NULL
GROUP BY Contrato, "Year", "Month" HAVING count(*) >= 2
