-- Entities that appear as head office of some loan.
SELECT e.Code, (h.Code IS NOT NULL) AS IsHeadOffice, CASE WHEN h.Code IS NOT NULL THEN 'document' ELSE 'entity' END AS Scope
FROM entity e LEFT JOIN (SELECT DISTINCT MainEntityCode AS Code FROM worker_credit) h ON h.Code = e.Code
