WITH rates AS (
    SELECT
        date_trunc('month', created_date)::DATE AS month, survey_type,
        coalesce(l1, 'NULL') AS ccr1, coalesce(l2, 'NULL') AS ccr2,
        count(DISTINCT response_id) AS responses,
        count(DISTINCT response_id) FILTER (csat > 3) AS positive,
        positive / responses AS csat_rate,
        1.96 * 1.96 / responses AS pull,
        sqrt(pull * csat_rate * (1 - csat_rate) + pull * pull / 4) AS reach
    FROM (${scored_responses})
    LEFT JOIN (${customer_reasons}) ON code = global_ccr_code
    GROUP BY 1, 2, 3, 4
)
SELECT
    * EXCLUDE (pull, reach),
    if(positive = 0, 0, (csat_rate + pull / 2 - reach) / (1 + pull)) AS low,
    if(positive = responses, 1, (csat_rate + pull / 2 + reach) / (1 + pull)) AS high
FROM rates
