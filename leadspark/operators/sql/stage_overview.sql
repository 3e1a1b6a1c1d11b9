-- All seven stages in pipeline order, zero-filled, with relative bars.
WITH stages(position, status) AS (VALUES (1, 'new'), (2, 'contacted'), (3, 'qualified'),
       (4, 'proposal'), (5, 'negotiation'), (6, 'won'), (7, 'lost')),
counts AS (SELECT s.position, s.status,
                  (SELECT count(*) FROM leads l WHERE l.status = s.status)::BIGINT AS leads
           FROM stages s)
SELECT position::INTEGER AS position, status, leads,
       (100.0 * leads / greatest(max(leads) OVER (), 1))::DOUBLE AS bar
FROM counts
