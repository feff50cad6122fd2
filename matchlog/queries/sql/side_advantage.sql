WITH records AS (
  SELECT if(grouping(game_mode) = 1, 'all', 'mode') AS scope, game_mode, count(*) AS n,
         count(*) FILTER (radiant_win) AS wins, wins / n AS p, 1.96::DOUBLE AS z
  FROM ${shared/current_matches} WHERE radiant_win IS NOT NULL
  GROUP BY ROLLUP (game_mode) HAVING n > 0
), intervals AS (
  SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
         z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
  FROM records
)
SELECT scope, game_mode, n AS matches, wins AS radiant_wins, p AS radiant_share,
       if(wins = 0, 0, centre - margin) AS share_low, centre + margin AS share_high,
       CASE WHEN share_low > 0.5 THEN 'Radiant' WHEN share_high < 0.5 THEN 'Dire'
            ELSE 'neither' END AS favoured
FROM intervals
