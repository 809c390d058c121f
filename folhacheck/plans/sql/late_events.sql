-- Events received more than 30 days after the month following their period.
WITH e AS (
  SELECT *, epoch_us(ClientReceivedDate) - epoch_us(CAST(make_date(RelatedYear, RelatedMonth, 1) + INTERVAL 1 MONTH AS TIMESTAMP)) AS d
  FROM declared_event WHERE RelatedYear IS NOT NULL AND RelatedMonth IS NOT NULL AND ClientReceivedDate IS NOT NULL
)
SELECT EntityCode, EventTypeEnum, RelatedYear, RelatedMonth,
       count(*) FILTER (WHERE d > 30 * 86400000000) AS Late, count(*) AS Total,
       CAST(max(floor(d / 86400000000)) FILTER (WHERE d > 30 * 86400000000) AS INTEGER) AS MaxDelayDays
FROM e GROUP BY ALL HAVING count(*) FILTER (WHERE d > 30 * 86400000000) > 0
