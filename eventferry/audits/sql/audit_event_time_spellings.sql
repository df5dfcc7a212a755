WITH classified AS (
    SELECT make_timestamp(epoch_us(msg_time))::DATE AS msg_date, event_time,
        regexp_extract(time_text,
            '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)$', 1) AS unzoned,
        CASE WHEN time_text IS NULL THEN 'missing'
            WHEN event_time IS NOT NULL
                THEN if(time_text[11] = 'T', 'iso', 'space') || if(length(time_text) = 19, '_seconds', '_fraction')
            WHEN try_cast(unzoned AS TIMESTAMP) >= '0001-01-01' THEN 'zoned'
            ELSE 'invalid' END AS spelling
    FROM topic_events
)
SELECT msg_date, spelling, count(*) AS n_messages, count(*) FILTER (spelling = 'space_seconds') AS n_strict,
    count(event_time) AS n_lenient, min(event_time) AS earliest, max(event_time) AS latest
FROM classified GROUP BY 1, 2
