WITH counts AS (
    SELECT
        date_trunc('week', created_date)::DATE AS week, country_name,
        coalesce(ccr3, 'NULL') AS ccr3, count(*) AS contacts
    FROM (${care_contacts})
    GROUP BY 1, 2, 3
),
changes AS (
    SELECT
        counts.*,
        coalesce(past.contacts, 0) AS prev_contacts,
        counts.contacts - prev_contacts AS increase,
        increase / past.contacts AS growth
    FROM counts
    LEFT JOIN counts AS past
        ON past.week = counts.week - 7 AND past.ccr3 = counts.ccr3
        AND past.country_name IS NOT DISTINCT FROM counts.country_name
)
SELECT
    week, country_name,
    row_number() OVER (PARTITION BY week, country_name ORDER BY increase DESC, ccr3)::INT
        AS position,
    * EXCLUDE (week, country_name)
FROM changes
WHERE increase > 0 AND week <> (SELECT min(week) FROM counts)
QUALIFY position <= 5
