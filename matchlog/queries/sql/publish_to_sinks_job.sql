SELECT unnest(['json', 'csv']) AS sink, * EXCLUDE (superseded) FROM ${shared/published_stats}
