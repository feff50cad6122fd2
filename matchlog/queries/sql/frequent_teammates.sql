WITH members AS (
  SELECT match_id, account_id, radiant, bool_or(won) OVER (PARTITION BY match_id, radiant) AS won
  FROM ${shared/current_events}
  QUALIFY player_slot = min(player_slot) OVER (PARTITION BY match_id, account_id)
), pairs AS (
  SELECT a.account_id, b.account_id AS teammate_id,
         count(*) FILTER (a.radiant = b.radiant) AS together,
         count(*) FILTER (a.radiant = b.radiant AND a.won) AS wins_together,
         count(*) FILTER (a.radiant <> b.radiant) AS against
  FROM members a JOIN members b USING (match_id) WHERE a.account_id <> b.account_id
  GROUP BY ALL HAVING together >= 2
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY together DESC, wins_together DESC, teammate_id)::INT AS place,
       * EXCLUDE (account_id)
FROM pairs QUALIFY place <= 5
