-- Each log record's value if it is a JSON object.
SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS message
FROM (SELECT *, try(decode(value)::JSON) AS parsed FROM event_log)
