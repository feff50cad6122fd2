WITH visits AS (
  SELECT account_id, week_start, min(week_start) OVER career AS cohort_week,
         lag(week_start) OVER career AS week_before
  FROM ${shared/current_events} WHERE account_id IS NOT NULL AND week_start IS NOT NULL
  GROUP BY account_id, week_start
  WINDOW career AS (PARTITION BY account_id ORDER BY week_start)
), cohorts AS (
  SELECT cohort_week, count(DISTINCT account_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(*) AS active, count(*) FILTER (week_before < week_start - 7) AS returned,
       active / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_no, cohort_size
