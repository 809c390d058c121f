-- Content rows stored more than once for one event and kind, with the number of different texts.
SELECT ReferenceId, ContentReferenceEnum, count(*) AS Rows, count(DISTINCT Content) AS Texts
FROM xml_content GROUP BY ReferenceId, ContentReferenceEnum HAVING count(*) >= 2
