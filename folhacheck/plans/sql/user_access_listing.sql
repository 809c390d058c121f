-- Access links of operators whose name contains '|'.
SELECT l.UserId, u.UserName, l.EntityId, e.Code, e.Description
FROM user_entity l JOIN app_user u ON u.Id = l.UserId JOIN entity e ON e.Id = l.EntityId
WHERE contains(u.UserName, '|')
