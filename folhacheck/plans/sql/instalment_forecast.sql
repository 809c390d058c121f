-- Instalments due after January 2025, one row per loan and coming month before they are counted.
WITH first_import AS (
  SELECT * FROM worker_credit WHERE "Year" = 2025 AND "Month" = 1
  QUALIFY row_number() OVER (PARTITION BY MainEntityCode, Cpf, Contrato ORDER BY Id) = 1
), running AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(CompetenciaFimDesconto, '(0[1-9]|1[0-2])/[0-9]{4}')
         THEN CAST(substr(CompetenciaFimDesconto, 4) AS INT) * 12 + CAST(substr(CompetenciaFimDesconto, 1, 2) AS INT) END,
    CASE WHEN regexp_full_match(CompetenciaInicioDesconto, '(0[1-9]|1[0-2])/[0-9]{4}')
         THEN CAST(substr(CompetenciaInicioDesconto, 4) AS INT) * 12 + CAST(substr(CompetenciaInicioDesconto, 1, 2) AS INT) + TotalParcelas - 1 END) AS ends
  FROM first_import f
  WHERE NOT EXISTS (SELECT 1 FROM declared_event e WHERE e.EventTypeEnum = 25 AND e.EventStatusEnum = 6 AND e.BusinessKey = f.Matricula
                    AND e.RelatedYear * 12 + e.RelatedMonth <= 2025 * 12 + 1)
), due AS (SELECT *, unnest(range(2025 * 12 + 2, ends + 1)) - 1 AS p FROM running)
SELECT MainEntityCode, CASE WHEN IfConcessoraCodigo < 1000 THEN lpad(CAST(IfConcessoraCodigo AS VARCHAR), 3, '0') ELSE CAST(IfConcessoraCodigo AS VARCHAR) END AS Lender,
       CAST(p // 12 AS INT) AS "Year", CAST(p % 12 + 1 AS INT) AS "Month", count(*) AS Loans, count(DISTINCT Cpf) AS Workers, sum(ValorParcela) AS Amount
FROM due GROUP BY ALL
