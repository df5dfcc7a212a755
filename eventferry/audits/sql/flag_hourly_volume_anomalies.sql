WITH sent AS (SELECT epoch_us(time_bucket(INTERVAL 1 HOUR, msg_time)) // 3600000000 AS hour FROM topic_messages),
hours AS (
    SELECT hour, count(sent.hour) AS n
    FROM (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM sent) LEFT JOIN sent USING (hour)
    GROUP BY hour
)
SELECT make_timestamptz(this.hour * 3600000000) AS hour_start, this.n AS n_messages, median(past.n)::BIGINT AS usual,
    CASE WHEN this.n > 3 * usual THEN 'spike' WHEN usual > 3 * this.n THEN 'drop' ELSE 'normal' END AS finding
FROM (SELECT *, hour - 24 * unnest(range(1, 8)) AS past_hour FROM hours) this
JOIN hours past ON past.hour = past_hour
GROUP BY this.hour, this.n
HAVING count(*) = 7
