SELECT * EXCLUDE (appended_at, value, log_rank) FROM ${shared/log_events}
