-- Portfolio per head office and month after dropping repeated imports.
WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY MainEntityCode, Cpf, "Year", "Month", Contrato ORDER BY Id) rn
                 FROM worker_credit) t WHERE rn = 1
), w AS (
  SELECT MainEntityCode, Competencia, Cpf, count(DISTINCT Contrato) AS Loans,
         sum(ValorLiberado) sr, min(ValorLiberado) mnr, max(ValorLiberado) mxr,
         sum(ValorParcela) si, min(ValorParcela) mni, max(ValorParcela) mxi, sum(TotalParcelas) st
  FROM dedup GROUP BY MainEntityCode, Competencia, Cpf
), g AS (
  SELECT MainEntityCode, Competencia,
         count(*) FILTER (WHERE Loans = 1) AS Workers1, count(*) FILTER (WHERE Loans = 2) AS Workers2,
         count(*) FILTER (WHERE Loans >= 3) AS Workers3Plus, count(DISTINCT Cpf) AS Workers,
         coalesce(sum(Loans), 0) AS TotalLoans, sum(sr) AS TotalReleased, min(mnr) AS MinReleased, max(mxr) AS MaxReleased,
         sum(si) AS TotalInstalments, min(mni) AS MinInstalment, max(mxi) AS MaxInstalment, sum(st) AS st
  FROM w GROUP BY MainEntityCode, Competencia
)
SELECT MainEntityCode, Competencia, Workers1, Workers2, Workers3Plus, Workers, TotalLoans,
       CAST(TotalReleased AS DECIMAL(25,2)) AS TotalReleased, MinReleased, MaxReleased,
       CAST(TotalInstalments AS DECIMAL(25,2)) AS TotalInstalments, MinInstalment, MaxInstalment,
       -- Averages rounded half up in exact integer arithmetic on hundredths (values are not negative).
       CAST(CASE WHEN TotalLoans = 0 THEN 0
                 ELSE CAST((CAST(st AS HUGEINT) * 200 + TotalLoans) // (2 * TotalLoans) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(18,2)) AS AvgTerm,
       CAST(CASE WHEN Workers = 0 THEN 0
                 ELSE CAST((CAST(TotalInstalments * 100 AS HUGEINT) * 2 + Workers) // (2 * Workers) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(18,2)) AS AvgInstalmentPerWorker
FROM g
