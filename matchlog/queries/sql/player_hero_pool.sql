WITH pools AS (
  SELECT account_id, hero_id, count(*) AS picks, count(*) FILTER (won) AS wins,
         picks / sum(picks) OVER (PARTITION BY account_id) AS share
  FROM ${shared/current_events} WHERE account_id IS NOT NULL AND hero_id <> 0
  GROUP BY account_id, hero_id
)
SELECT account_id, sum(picks)::BIGINT AS games, count(*) AS heroes,
       first(hero_id ORDER BY picks DESC, wins DESC, hero_id) AS main_hero_id,
       max(share) AS main_share, 1 / sum(share * share) AS effective_heroes
FROM pools GROUP BY account_id
