WITH totals AS (
    SELECT
        date_trunc('week', created_date)::DATE AS week, country_name,
        coalesce(sum(COLUMNS('^(orders|sessions|contacts|csat_.*|fcr.*|recontact)')), 0)::BIGINT
    FROM (${overall_follow})
    GROUP BY ALL
)
SELECT
    week, country_name, orders, sessions, contacts,
    sessions / nullif(orders, 0) AS session_rate,
    contacts / nullif(orders, 0) AS contact_rate,
    csat_positive_response_all / nullif(csat_response_all, 0) AS csat_all,
    csat_positive_response_ac / nullif(csat_response_ac, 0) AS csat_ac,
    csat_positive_response_ssf / nullif(csat_response_ssf, 0) AS csat_ssf,
    csat_response_ssf / nullif(csat_triggered_ssf, 0) AS survey_response_rate,
    fcr / nullif(fcr_contacts, 0) AS fcr_rate,
    recontact / nullif(fcr_contacts, 0) AS recontact_rate
FROM totals
