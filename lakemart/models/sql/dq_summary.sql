-- Failing records per rule.
SELECT entity, rule, count(*) AS failing_rows FROM dq_issues GROUP BY ALL
