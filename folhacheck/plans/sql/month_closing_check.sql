-- Whether January 2025 can be closed, per entity.
WITH pay AS (
  SELECT *, RelatedYear * 12 + RelatedMonth AS p FROM declared_event
  WHERE EventTypeEnum = 8 AND BusinessKey IS NOT NULL AND RelatedYear * 12 + RelatedMonth IN (2025 * 12 + 1, 2024 * 12 + 12)
), counted AS (
  SELECT * FROM pay QUALIFY row_number() OVER (PARTITION BY BusinessKey, p ORDER BY ClientReceivedDate DESC NULLS LAST, Id DESC) = 1
), judged AS (
  SELECT *, p = 2024 * 12 + 12 AND NOT EXISTS (
    SELECT 1 FROM declared_event e WHERE e.BusinessKey = c.BusinessKey AND (
      (e.EventTypeEnum = 8 AND e.RelatedYear * 12 + e.RelatedMonth = 2025 * 12 + 1)
      OR (e.EventTypeEnum = 25 AND e.EventStatusEnum = 6 AND e.RelatedYear * 12 + e.RelatedMonth <= 2025 * 12 + 1))) AS gone
  FROM counted c
), sums AS (
  SELECT EntityCode, count(*) FILTER (WHERE p = 2025 * 12 + 1 AND EventStatusEnum = 6) AS Accepted,
         count(*) FILTER (WHERE p = 2025 * 12 + 1 AND EventStatusEnum = 7) AS Rejected,
         count(*) FILTER (WHERE p = 2025 * 12 + 1 AND EventStatusEnum NOT IN (6, 7)) AS "Open", count(*) FILTER (WHERE gone) AS Missing
  FROM judged GROUP BY EntityCode
), t AS (SELECT DISTINCT EntityCode FROM declared_event WHERE EventTypeEnum = 43 AND EventStatusEnum = 6 AND RelatedYear = 2025 AND RelatedMonth = 1)
SELECT s.*, t.EntityCode IS NOT NULL AS Totals, t.EntityCode IS NOT NULL AND Rejected + "Open" + Missing = 0 AS Ready
FROM sums s LEFT JOIN t ON t.EntityCode = s.EntityCode
