WITH spans AS (
    SELECT country_name, creation_timestamp AS opens, resolution_timestamp AS closes
    FROM (${care_contacts})
    WHERE (closes <= opens) IS NOT TRUE
),
changes AS (
    SELECT country_name, opens AS instant, 1 AS change FROM spans
    UNION ALL SELECT country_name, closes, -1 FROM spans WHERE closes IS NOT NULL
),
-- The level is also read at the start of each hour, for the backlog carried in.
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY country_name ORDER BY instant)::BIGINT AS level
    FROM (FROM changes UNION ALL SELECT country_name, date_trunc('hour', instant), 0 FROM changes)
)
SELECT
    country_name, date_trunc('hour', instant) AS hour_start,
    count(*) FILTER (change = 1) AS opened,
    count(*) FILTER (change = -1) AS resolved,
    arg_max(level, instant) AS open_at_end,
    max(level) AS peak_open
FROM levels
GROUP BY ALL
