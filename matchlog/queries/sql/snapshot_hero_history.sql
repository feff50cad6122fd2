WITH saved AS (
  FROM ${shared/snapshot_elements} WHERE hero_id <> 0
  QUALIFY position = max(position) OVER (PARTITION BY snapshot_id, hero_id)
)
SELECT hero_id, date_trunc('week', timezone('UTC', saved_at))::DATE AS week_start,
       count(*) AS snapshots, sum(total_picks)::BIGINT AS picks, sum(total_wins)::BIGINT AS wins,
       100 * wins / nullif(picks, 0) AS win_rate
FROM saved GROUP BY hero_id, week_start
