-- Establishments whose latest accepted registration carries the employer root of entity 10007.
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
)
SELECT CnpjCno, EntityCode FROM reg WHERE LegalEntityDocument IN (SELECT Root FROM root)
