WITH windows AS (
    SELECT account_id, count(*) OVER ahead AS peak_requests, fetched_at AS peak_start,
           count(*) FILTER (status = 429) OVER ahead AS throttled_in_peak
    FROM bodies
    WINDOW ahead AS (PARTITION BY account_id ORDER BY epoch_us(fetched_at) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY peak_requests DESC, peak_start) = 1
