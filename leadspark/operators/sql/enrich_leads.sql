-- Every lead with its owner's and creator's current names and emails.
SELECT l.id, l.name, l.status, l.assigned_to, a.name AS assigned_to_name,
       a.email AS assigned_to_email, l.created_by, c.name AS created_by_name,
       c.email AS created_by_email
FROM leads l LEFT JOIN users a ON a.id = l.assigned_to LEFT JOIN users c ON c.id = l.created_by
