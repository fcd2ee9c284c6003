WITH given AS (
    SELECT
        *, date_trunc('month', created_date)::DATE AS month,
        count(DISTINCT response_id) OVER (PARTITION BY month, survey_type) AS total
    FROM (${scored_responses})
),
mentions AS (
    SELECT *, unnest(attributes) AS attribute
    FROM given
)
SELECT
    month, survey_type, attribute,
    count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (csat <= 3) AS negative,
    responses / any_value(total) AS mention_rate,
    row_number() OVER (PARTITION BY month, survey_type
        ORDER BY negative DESC, responses DESC, attribute)::INT
        AS position
FROM mentions
GROUP BY 1, 2, 3
