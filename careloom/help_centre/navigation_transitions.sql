WITH views AS (${page_views})
SELECT
    here.page_id AS from_page, there.page_id AS to_page,
    count(*) AS moves,
    count(DISTINCT here.session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY here.page_id) AS probability,
    quantile_cont(date_diff('second', here.created_at, there.created_at), 0.5) AS median_secs
FROM views AS here
LEFT JOIN views AS there ON there.session_id = here.session_id AND there.step = here.step + 1
GROUP BY 1, 2
