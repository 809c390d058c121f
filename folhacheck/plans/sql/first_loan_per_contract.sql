-- First-imported row (smallest Id) per head office, worker, month and contract.
SELECT Id, MainEntityCode, Cpf, "Year", "Month", Contrato, ValorParcela
FROM (SELECT *, row_number() OVER (PARTITION BY MainEntityCode, Cpf, "Year", "Month", Contrato ORDER BY Id) AS rn
      FROM worker_credit) t
WHERE rn = 1
