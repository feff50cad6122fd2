WITH player_events AS ${shared/log_events}
SELECT * EXCLUDE ("timestamp") FROM ${hero_stats}
