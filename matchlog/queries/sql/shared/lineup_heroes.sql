-- Each distinct hero of each side, and whether the side won.
SELECT DISTINCT match_id, radiant, hero_id, side_won AS won
FROM (SELECT *, bool_or(won) OVER (PARTITION BY match_id, radiant) AS side_won
      FROM ${shared/current_events})
WHERE hero_id <> 0
