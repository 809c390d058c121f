-- Content table without receipts and returns of rejected events.
SELECT c.ReferenceId, c.ContentReferenceEnum, c.Content FROM xml_content c
WHERE c.ContentReferenceEnum = 0
   OR c.ReferenceId NOT IN (SELECT Id FROM declared_event WHERE EventStatusEnum = 7)
