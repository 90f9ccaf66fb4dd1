-- Whether each file changes its source.
SELECT
    file_id, source_name, sha256,
    last_value(CASE WHEN header_ok THEN sha256 END IGNORE NULLS) OVER (
        PARTITION BY source_name ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_sha256,
    CASE WHEN NOT header_ok THEN 'rejected' WHEN sha256 = previous_sha256 THEN 'skipped' ELSE 'loaded' END AS action
FROM extract_and_validate JOIN landed_files USING (file_id, source_name)
