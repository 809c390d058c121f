-- Latest fund-base event per enrolment and period.
SELECT BusinessKey, RelatedYear, RelatedMonth, Id AS EventId, ClientReceivedDate FROM (
  SELECT *, row_number() OVER (PARTITION BY BusinessKey, RelatedYear, RelatedMonth
                               ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) rn
  FROM declared_event WHERE EventTypeEnum = 47 AND EventStatusEnum <= 7 AND BusinessKey IS NOT NULL) t
WHERE rn = 1
