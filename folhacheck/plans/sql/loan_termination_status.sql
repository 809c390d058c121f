-- Loans with each accepted termination of their enrolment, labelled when it is earlier.
SELECT w.Id, w.Matricula, w."Year", w."Month", t.Id AS TerminationEventId,
       CASE WHEN t.Id IS NOT NULL AND t.RelatedYear * 12 + t.RelatedMonth < w."Year" * 12 + w."Month"
            THEN 'Inativo desde: ' || lpad(CAST(t.RelatedMonth AS VARCHAR), 2, '0') || '/' || CAST(t.RelatedYear AS VARCHAR) END AS Label
FROM worker_credit w
LEFT JOIN declared_event t ON t.EventTypeEnum = 25 AND t.EventStatusEnum = 6 AND t.BusinessKey = w.Matricula
