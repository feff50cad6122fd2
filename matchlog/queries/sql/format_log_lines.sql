WITH formatted AS (
  SELECT DISTINCT * REPLACE (
    replace(strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
      AS "timestamp",
    regexp_replace(printf('%.2f', round(kda, 2)), '0$', '') AS kda)
  FROM player_events
), spelled AS (
  SELECT event_id, coalesce(COLUMNS(* EXCLUDE (event_id))::VARCHAR, 'None') FROM formatted
)
SELECT event_id,
       concat_ws(' | ', "timestamp", event_type, 'match_id=' || match_id, 'hero=' || hero_name,
                 'player=' || player_name, 'team=' || team, 'kills=' || kills, 'deaths=' || deaths,
                 'assists=' || assists, 'kda=' || kda, 'gpm=' || gpm, 'xpm=' || xpm,
                 'result=' || result, 'duration=' || duration || 's') AS line
FROM spelled
