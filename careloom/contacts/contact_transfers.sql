WITH legs AS (
    SELECT DISTINCT contact_id, created_at_mvd, lob
    FROM ops_contacts
    WHERE contact_id IS NOT NULL AND created_at_mvd IS NOT NULL
    QUALIFY bool_or(service = 'Customer') OVER (PARTITION BY contact_id)
),
handovers AS (
    SELECT
        contact_id, lob AS from_lob, lead(lob) OVER in_order AS to_lob,
        date_diff('second', created_at_mvd, lead(created_at_mvd) OVER in_order) AS secs
    FROM legs
    WINDOW in_order AS (PARTITION BY contact_id ORDER BY created_at_mvd, lob NULLS FIRST)
)
SELECT
    from_lob, to_lob,
    count(*) AS transfers,
    count(DISTINCT contact_id) AS contacts,
    avg(secs) AS mean_secs,
    count(*) / sum(count(*)) OVER (PARTITION BY from_lob) AS share
FROM handovers
WHERE secs IS NOT NULL
GROUP BY 1, 2
