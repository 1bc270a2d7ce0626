-- By brute force: each day of a state is paired with the thirty before it.
-- uses: customer_orders, smoothing_priors
WITH days AS (
    SELECT state, delivered_ts::DATE AS day, count(*) AS delivered_n, count(*) FILTER (is_late) AS late_n
    FROM customer_orders
    WHERE state IS NOT NULL AND delivered_ts IS NOT NULL
    GROUP BY ALL
), looked_back AS (
    SELECT
        today.*,
        coalesce(sum(earlier.delivered_n), 0)::BIGINT AS delivered_30d,
        coalesce(sum(earlier.late_n), 0)::BIGINT AS late_30d
    FROM days today
    LEFT JOIN days earlier ON earlier.state = today.state AND today.day - earlier.day BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT *, (late_30d + 20 * (FROM smoothing_priors SELECT prior_late)) / (delivered_30d + 20) AS state_late_rate_30d
FROM looked_back
