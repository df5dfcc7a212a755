WITH visits AS (
    SELECT name, date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS week
    FROM warehouse_events WHERE name IS NOT NULL AND event_time IS NOT NULL
), shoppers AS (
    SELECT name, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM visits GROUP BY name
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT name) AS n_active,
    cohort_size, n_active / cohort_size AS retention
FROM visits JOIN shoppers USING (name)
GROUP BY cohort_week, weeks_later, cohort_size
