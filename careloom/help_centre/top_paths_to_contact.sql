WITH on_the_way AS (
    FROM (${page_views})
    QUALIFY step <= min(step) FILTER (opens_contact) OVER (PARTITION BY session_id)
        AND page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY step)
),
paths AS (
    SELECT string_agg(page_id, ' > ' ORDER BY step) AS path FROM on_the_way GROUP BY session_id
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, path)::INT AS position,
    path,
    count(*) AS sessions,
    count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY path
QUALIFY position <= 50
