-- Loans and accepted terminations of their enrolment where four rules for "ended before this month" disagree.
SELECT * FROM (
  SELECT w.Id, e.Id AS TerminationEventId, w.Matricula, w."Year", w."Month",
         e.RelatedYear AS TerminationYear, e.RelatedMonth AS TerminationMonth,
         (e.RelatedYear, e.RelatedMonth) < (w."Year", w."Month") AS Chronological,
         CAST(e.RelatedMonth || '' || e.RelatedYear AS INT) < CAST(w."Month" || '' || w."Year" AS INT) AS MonthFirstNumber,
         e.RelatedMonth || '' || e.RelatedYear < w."Month" || '' || w."Year" AS MonthFirstText,
         w."Year" >= e.RelatedYear AND w."Month" > e.RelatedMonth AS YearAndMonth
  FROM worker_credit w JOIN declared_event e ON e.BusinessKey = w.Matricula
  WHERE e.EventTypeEnum = 25 AND e.EventStatusEnum = 6 AND e.RelatedYear IS NOT NULL AND e.RelatedMonth IS NOT NULL) t
WHERE NOT (Chronological = MonthFirstNumber AND Chronological = MonthFirstText AND Chronological = YearAndMonth)
