-- Every audit event with the actor's current name and role and the lead's name.
SELECT e.id, e.lead_id, e.user_id, e.action, e.details, e.created_at,
       u.name AS user_name, u.role AS user_role, l.name AS lead_name
FROM activity_logs e LEFT JOIN users u ON u.id = e.user_id LEFT JOIN leads l ON l.id = e.lead_id
