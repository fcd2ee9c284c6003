WITH days AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2025-02-16', INTERVAL 1 DAY))::DATE
)
FROM (${fail_rate_v3_in_window})
