SELECT *, events / sum(events) OVER () AS share FROM ${hero_pick_counts}
