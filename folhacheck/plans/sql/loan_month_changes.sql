-- What became of each contract between December 2024 and January 2025.
WITH month_text AS (
  SELECT *, CASE WHEN regexp_full_match(CompetenciaFimDesconto, '(0[1-9]|1[0-2])/[0-9]{4}')
                 THEN CAST(substr(CompetenciaFimDesconto, 4) AS INT) * 12 + CAST(substr(CompetenciaFimDesconto, 1, 2) AS INT) END AS stated,
            CASE WHEN regexp_full_match(CompetenciaInicioDesconto, '(0[1-9]|1[0-2])/[0-9]{4}')
                 THEN CAST(substr(CompetenciaInicioDesconto, 4) AS INT) * 12 + CAST(substr(CompetenciaInicioDesconto, 1, 2) AS INT) END AS begun
  FROM worker_credit WHERE trim(Contrato, ' ') <> ''
), l AS (
  SELECT right(repeat('0', 11) || Cpf, 11) AS tax, trim(Contrato, ' ') AS number, "Year" * 12 + "Month" AS p, Id, MainEntityCode, Matricula, ValorParcela,
         coalesce(stated, begun + TotalParcelas - 1) AS ends
  FROM month_text
  QUALIFY row_number() OVER (PARTITION BY tax, number, p ORDER BY Id) = 1
), o AS (SELECT * FROM l WHERE p = 2024 * 12 + 12), n AS (SELECT * FROM l WHERE p = 2025 * 12 + 1)
SELECT coalesce(o.tax, n.tax) AS Cpf, coalesce(o.number, n.number) AS Contrato,
       CASE WHEN o.Id IS NULL THEN 'new' WHEN n.Id IS NULL AND o.ends <= 2024 * 12 + 12 THEN 'ended' WHEN n.Id IS NULL THEN 'missing'
            WHEN o.MainEntityCode <> n.MainEntityCode OR o.Matricula <> n.Matricula THEN 'moved'
            WHEN o.ValorParcela <> n.ValorParcela THEN 'changed' ELSE 'same' END AS Change,
       o.Id AS PreviousId, n.Id AS Id, o.ValorParcela AS PreviousParcela, n.ValorParcela AS Parcela
FROM o FULL JOIN n ON o.tax = n.tax AND o.number = n.number
