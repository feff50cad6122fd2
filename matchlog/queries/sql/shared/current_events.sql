-- The last version of every event whose match and slot are known.
SELECT *, player_slot < 128 AS radiant, coalesce(result = 'WIN', false) AS won,
       timezone('UTC', "timestamp")::DATE AS event_date,
       date_trunc('week', timezone('UTC', "timestamp"))::DATE AS week_start
FROM ${shared/keyed_events}
WHERE match_id IS NOT NULL AND player_slot IS NOT NULL
