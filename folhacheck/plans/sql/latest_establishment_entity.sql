-- Entity of the latest accepted registration per zero-padded establishment number.
SELECT CnpjCno, EntityCode, Id AS EventId FROM (
  SELECT right(repeat('0', 14) || BusinessKey, 14) AS CnpjCno, EntityCode, Id,
         row_number() OVER (PARTITION BY right(repeat('0', 14) || BusinessKey, 14)
                            ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) rn
  FROM declared_event WHERE EventTypeEnum = 1 AND EventStatusEnum = 6 AND BusinessKey IS NOT NULL) t
WHERE rn = 1
