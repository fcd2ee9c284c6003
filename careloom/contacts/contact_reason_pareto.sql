WITH counts AS (
    SELECT
        date_trunc('month', created_date)::DATE AS month, country_name,
        coalesce(COLUMNS('^ccr'), 'NULL'), count(*) AS contacts
    FROM (${care_contacts})
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER ranked::INT AS position,
    contacts / sum(contacts) OVER market AS share,
    sum(contacts) OVER ranked / sum(contacts) OVER market AS cumulative_share,
    100 * (sum(contacts) OVER ranked - contacts) < 80 * sum(contacts) OVER market AS in_top80
FROM counts
WINDOW
    market AS (PARTITION BY month, country_name),
    ranked AS (PARTITION BY month, country_name ORDER BY contacts DESC, ccr1, ccr2, ccr3)
