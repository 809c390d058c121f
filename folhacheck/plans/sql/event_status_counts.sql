-- Events per entity, period, type and status.
SELECT EntityCode, RelatedYear, RelatedMonth, EventTypeEnum, EventStatusEnum, count(*) AS Events,
       count(*) FILTER (WHERE ToAnalyze) AS ToAnalyze, max(ClientReceivedDate) AS LatestReceived
FROM declared_event GROUP BY ALL
