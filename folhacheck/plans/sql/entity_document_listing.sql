-- Distinct entity and employer documents of events of January 2025 of types 0, 1, 8 and 47.
SELECT DISTINCT EntityCode, LegalEntityDocument, OriginLegalDocument FROM declared_event
WHERE RelatedYear = 2025 AND RelatedMonth = 1 AND EventTypeEnum IN (0, 1, 8, 47)
