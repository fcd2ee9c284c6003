WITH ticks AS (
    SELECT DISTINCT
        response_id, if(csat > 3, 'positive', 'negative') AS tone, unnest(attributes) AS attribute
    FROM (${scored_responses})
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY tone, attribute) AS holding,
        count(DISTINCT response_id) OVER (PARTITION BY tone) AS baskets
    FROM ticks
)
SELECT
    tone, a.attribute AS attribute_a, b.attribute AS attribute_b,
    count(*) AS together, a.holding AS baskets_a, b.holding AS baskets_b,
    together * a.baskets / (a.holding * b.holding) AS lift
FROM counted AS a
JOIN counted AS b USING (response_id, tone)
WHERE a.attribute < b.attribute
GROUP BY tone, a.attribute, b.attribute, a.holding, b.holding, a.baskets
