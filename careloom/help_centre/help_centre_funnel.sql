WITH with_article AS (
    SELECT
        *,
        min(created_at) FILTER (starts_with(page_id, 'article_')) OVER (PARTITION BY session_id)
            AS read_at
    FROM (${page_views})
),
with_form AS (
    SELECT
        *,
        min(created_at) FILTER (page_id = 'chat_form' AND created_at >= read_at)
            OVER (PARTITION BY session_id) AS form_at
    FROM with_article
),
entries AS (
    SELECT *, bool_or(opens_contact AND created_at >= form_at) OVER (PARTITION BY session_id)
        AS wrote
    FROM with_form
    QUALIFY step = 1
)
SELECT
    date_trunc('week', created_at)::DATE AS week, page_id AS entry_page,
    count(*) AS sessions,
    count(read_at) AS read_article,
    count(form_at) AS opened_form,
    count(*) FILTER (wrote) AS created_contact,
    created_contact / sessions AS conversion
FROM entries
GROUP BY 1, 2
