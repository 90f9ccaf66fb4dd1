-- The final quarantine table.
SELECT DISTINCT md5(value) AS payload_md5, reject_reason AS reason, value AS payload
FROM judged_messages
WHERE reject_reason IS NOT NULL
