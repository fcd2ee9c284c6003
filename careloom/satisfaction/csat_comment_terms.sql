WITH uses AS (
    SELECT
        response_id, csat,
        unnest(regexp_extract_all(lower(nfc_normalize(qcomment)), '\p{L}{3,}')) AS term
    FROM (${scored_responses})
)
SELECT
    term,
    count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (csat <= 3) AS negative,
    negative / responses AS negative_rate,
    negative_rate / (
        SELECT nullif(count(DISTINCT response_id) FILTER (csat <= 3), 0)
            / count(DISTINCT response_id)
        FROM uses
    ) AS lift
FROM uses
GROUP BY term
HAVING responses >= 5
