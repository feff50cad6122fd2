SELECT coalesce(match_id::VARCHAR, 'None')
         || '_' || coalesce(player_slot::VARCHAR, 'None') AS doc_id,
       * EXCLUDE (run_id)
FROM ${shared/keyed_events}
