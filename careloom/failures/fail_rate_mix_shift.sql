WITH mix AS (
    SELECT
        country_code, date_trunc('month', registered_at)::DATE AS month, vertical,
        count(*) / sum(count(*)) OVER (PARTITION BY country_code, month) AS share,
        avg(failed::INT) AS rate
    FROM (${distinct_orders})
    WHERE country_code IS NOT NULL
    GROUP BY 1, 2, 3
),
previous AS (
    SELECT
        country_code, (month + INTERVAL 1 MONTH)::DATE AS month, vertical,
        share AS prev_share, rate AS prev_rate
    FROM mix
),
paired AS (
    SELECT country_code, month, vertical, coalesce(max(COLUMNS('share|rate')), 0)
    FROM (FROM mix UNION ALL BY NAME FROM previous)
    SEMI JOIN mix USING (country_code, month)
    SEMI JOIN previous USING (country_code, month)
    GROUP BY ALL
)
SELECT
    country_code, month, vertical, share, prev_share, rate, prev_rate,
    (share - prev_share) * prev_rate AS mix_effect,
    share * (rate - prev_rate) AS rate_effect
FROM paired
