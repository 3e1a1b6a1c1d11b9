-- Non-null references without a parent row.
SELECT 'leads' AS child_table, 'assigned_to' AS child_column, id AS row_key, assigned_to AS missing
FROM leads WHERE assigned_to IS NOT NULL AND assigned_to NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'leads', 'created_by', id, created_by
FROM leads WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'activity_logs', 'lead_id', id, lead_id
FROM activity_logs WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT id FROM leads WHERE id IS NOT NULL)
UNION ALL
SELECT 'activity_logs', 'user_id', id, user_id
FROM activity_logs WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'refresh_tokens', 'user_id', id, user_id
FROM refresh_tokens WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'agent_assignment_tracker', 'agent_id', agent_id, agent_id
FROM agent_assignment_tracker
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
