SELECT coalesce(stated_id::VARCHAR, 'unknown') AS archive_key, response_id, fetched_at,
       count(*) OVER (PARTITION BY stated_id) AS fetches, body
FROM ${shared/response_objects} WHERE usable
QUALIFY row_number() OVER (PARTITION BY stated_id ORDER BY fetched_at DESC, response_id DESC) = 1
