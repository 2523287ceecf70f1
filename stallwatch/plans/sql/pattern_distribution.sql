-- The list counted by pattern and reason.
-- uses: opportunity_pattern
SELECT
    pattern,
    reason,
    count(*) AS row_count,
    count(DISTINCT rep_id) AS rep_count,
    count(*) / (SELECT count(*) FROM opportunity_pattern) AS share
FROM opportunity_pattern
GROUP BY pattern, reason
