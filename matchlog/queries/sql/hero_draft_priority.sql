WITH drafts AS (
  FROM match_drafts WHERE match_id IS NOT NULL
  QUALIFY draft_id = max(draft_id) OVER (PARTITION BY match_id)
), used AS (
  FROM (SELECT match_id, game_mode, radiant_win, generate_subscripts(actions, 1) AS turn,
               unnest(actions, recursive := true)
        FROM drafts)
  WHERE is_pick IS NOT NULL AND radiant IS NOT NULL AND hero_id > 0
  QUALIFY turn = min(turn) OVER (PARTITION BY match_id, hero_id)
), placed AS (
  SELECT *, min(turn) FILTER (is_pick) OVER (PARTITION BY match_id) AS first_pick,
         count(DISTINCT match_id) OVER (PARTITION BY game_mode) AS drafts
  FROM used
)
SELECT game_mode, hero_id, drafts, count(*) FILTER (is_pick) AS picks,
       count(*) FILTER (NOT is_pick) AS bans, count(*) FILTER (turn = first_pick) AS first_picks,
       100 * count(*) / drafts AS contest_rate,
       100 * picks / nullif(drafts - bans, 0) AS open_pick_rate,
       100 * count(*) FILTER (is_pick AND radiant = radiant_win) / nullif(picks, 0) AS win_rate
FROM placed GROUP BY game_mode, hero_id, drafts
