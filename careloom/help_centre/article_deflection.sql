WITH views AS (
    SELECT
        *,
        bool_or(opens_contact) OVER (PARTITION BY session_id ORDER BY created_at DESC) AS escalates
    FROM (${page_views})
),
rates AS (
    SELECT
        page_id,
        count(DISTINCT session_id) AS readers,
        count(DISTINCT session_id) FILTER (escalates) AS escalated,
        (readers - escalated) / readers AS deflection_rate,
        1.96 * 1.96 / readers AS pull,
        sqrt(pull * deflection_rate * (1 - deflection_rate) + pull * pull / 4) AS reach
    FROM views
    WHERE starts_with(page_id, 'article_')
    GROUP BY 1
)
SELECT
    * EXCLUDE (pull, reach),
    if(escalated = readers, 0, (deflection_rate + pull / 2 - reach) / (1 + pull)) AS low,
    if(escalated = 0, 1, (deflection_rate + pull / 2 + reach) / (1 + pull)) AS high
FROM rates
