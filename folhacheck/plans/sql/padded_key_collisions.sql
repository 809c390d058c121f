-- Padded establishment numbers reached from several raw forms.
SELECT right(repeat('0', 14) || BusinessKey, 14) AS CnpjCno, count(DISTINCT BusinessKey) AS RawForms,
       count(DISTINCT EntityCode) AS Entities
FROM declared_event WHERE EventTypeEnum = 1 AND BusinessKey IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT BusinessKey) >= 2
