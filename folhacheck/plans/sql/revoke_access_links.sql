-- Links left after revoking '|' users from entities 10007, 12335, 16711, 21289 and 25934.
SELECT l.UserId, l.EntityId FROM user_entity l
LEFT JOIN app_user u ON u.Id = l.UserId LEFT JOIN entity e ON e.Id = l.EntityId
WHERE NOT (coalesce(contains(u.UserName, '|'), false)
           AND coalesce(e.Code IN ('10007', '12335', '16711', '21289', '25934'), false))
