-- The portfolio summary per head office and month rolled up to one row per month.
WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY MainEntityCode, Cpf, "Year", "Month", Contrato ORDER BY Id) rn
                 FROM worker_credit) t WHERE rn = 1
), w AS (
  SELECT MainEntityCode, Competencia, Cpf, count(DISTINCT Contrato) AS Loans, sum(ValorLiberado) sr,
         sum(ValorParcela) si, min(ValorParcela) mni, max(ValorParcela) mxi
  FROM dedup GROUP BY MainEntityCode, Competencia, Cpf
), g AS (
  SELECT MainEntityCode, Competencia,
         count(*) FILTER (WHERE Loans = 1) AS Workers1, count(*) FILTER (WHERE Loans = 2) AS Workers2,
         count(*) FILTER (WHERE Loans >= 3) AS Workers3Plus, count(DISTINCT Cpf) AS Workers,
         coalesce(sum(Loans), 0) AS TotalLoans, sum(sr) AS TotalReleased, sum(si) AS TotalInstalments,
         min(mni) AS MinInstalment, max(mxi) AS MaxInstalment
  FROM w GROUP BY MainEntityCode, Competencia
)
SELECT CAST(substr(Competencia, 4, 4) AS INTEGER) AS "Year", CAST(substr(Competencia, 1, 2) AS INTEGER) AS "Month",
       sum(Workers1) AS Workers1, sum(Workers2) AS Workers2, sum(Workers3Plus) AS Workers3Plus,
       sum(Workers) AS Workers, sum(TotalLoans) AS TotalLoans,
       CAST(sum(TotalReleased) AS DECIMAL(25,2)) AS TotalReleased,
       CAST(sum(TotalInstalments) AS DECIMAL(25,2)) AS TotalInstalments,
       min(MinInstalment) AS MinInstalment, max(MaxInstalment) AS MaxInstalment
FROM g GROUP BY 1, 2
