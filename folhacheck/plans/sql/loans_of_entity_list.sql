-- Loans joined to the latest registered establishments of every entity, with loans per establishment.
WITH est AS (
  SELECT CnpjCno, EntityCode FROM (
    SELECT right(repeat('0', 14) || BusinessKey, 14) AS CnpjCno, EntityCode,
           row_number() OVER (PARTITION BY right(repeat('0', 14) || BusinessKey, 14)
                              ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) rn
    FROM declared_event WHERE EventTypeEnum = 1 AND EventStatusEnum = 6 AND BusinessKey IS NOT NULL) t
  WHERE rn = 1 AND EntityCode IN (SELECT Code FROM entity)
), j AS (
  SELECT w.Id, est.EntityCode, est.CnpjCno, w.Matricula
  FROM worker_credit w JOIN est ON right(repeat('0', 14) || w.NumeroInscricaoEstabelecimento, 14) = est.CnpjCno
)
SELECT Id, EntityCode, CnpjCno, Matricula, count(*) OVER (PARTITION BY CnpjCno) AS GroupSize FROM j
