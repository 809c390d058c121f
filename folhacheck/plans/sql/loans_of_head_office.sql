-- Loans of January 2025 whose establishment number is the tail of an establishment key of head office 10007.
WITH reg AS (
  SELECT * FROM (
    SELECT right(repeat('0', 14) || BusinessKey, 14) AS CnpjCno, EntityCode, LegalEntityDocument,
           row_number() OVER (PARTITION BY right(repeat('0', 14) || BusinessKey, 14)
                              ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) rn
    FROM declared_event WHERE EventTypeEnum = 1 AND EventStatusEnum = 6 AND BusinessKey IS NOT NULL) t WHERE rn = 1
), root AS (
  SELECT LegalEntityDocument AS Root FROM (
    SELECT *, row_number() OVER (ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) rn
    FROM declared_event WHERE EntityCode = '10007' AND LegalEntityDocument IS NOT NULL) t WHERE rn = 1
), est AS (
  SELECT CnpjCno, EntityCode FROM reg WHERE LegalEntityDocument IN (SELECT Root FROM root)
)
SELECT w.Id, w.Matricula, w.Contrato, w.NumeroInscricaoEstabelecimento, w.ValorParcela, est.CnpjCno, est.EntityCode
FROM worker_credit w JOIN est
  ON length(w.NumeroInscricaoEstabelecimento) <= 14
 AND right(est.CnpjCno, length(w.NumeroInscricaoEstabelecimento)) = w.NumeroInscricaoEstabelecimento
WHERE w."Year" = 2025 AND w."Month" = 1 AND trim(w.NumeroInscricaoEstabelecimento) <> ''
