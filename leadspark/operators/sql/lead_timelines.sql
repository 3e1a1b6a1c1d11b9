-- The 20 latest events of every lead, newest first.
SELECT lead_id, rank::INTEGER AS rank, id, action, created_at FROM (
  SELECT lead_id, id, action, created_at,
         row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, id) AS rank
  FROM activity_logs WHERE lead_id IS NOT NULL)
WHERE rank <= 20
