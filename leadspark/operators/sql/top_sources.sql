-- The five sources with the most leads.
SELECT source, leads, (row_number() OVER (ORDER BY leads DESC, source))::INTEGER AS position
FROM (SELECT source, count(*)::BIGINT AS leads FROM leads WHERE source IS NOT NULL GROUP BY source)
ORDER BY leads DESC, source LIMIT 5
