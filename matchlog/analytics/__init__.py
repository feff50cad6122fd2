"""Reports on heroes, lineups, matches, players and data quality."""
