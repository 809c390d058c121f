-- Entities whose latest event carries the employer root of head office 10007.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EntityCode ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) rn
                 FROM declared_event) t WHERE rn = 1
), root AS (
  SELECT LegalEntityDocument AS Root FROM (
    SELECT *, row_number() OVER (ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) rn
    FROM declared_event WHERE EntityCode = '10007' AND LegalEntityDocument IS NOT NULL) t WHERE rn = 1
)
SELECT DISTINCT EntityCode FROM latest WHERE LegalEntityDocument IN (SELECT Root FROM root)
