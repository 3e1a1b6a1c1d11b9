-- Leads per status text, largest first, ties by status.
SELECT status, count(*)::BIGINT AS leads,
       (row_number() OVER (ORDER BY count(*) DESC, status))::INTEGER AS position
FROM leads GROUP BY status
