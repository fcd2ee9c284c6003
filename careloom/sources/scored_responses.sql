-- Customer responses with an id and a score, and their ticked attributes.
SELECT
    *,
    [lower(trim(piece, ' ')) FOR piece IN string_split(qneutral, ',') IF trim(piece, ' ') <> '']
        AS attributes
FROM csat_responses
WHERE stakeholder = 'Customer' AND response_id IS NOT NULL AND csat < 6
