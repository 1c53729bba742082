-- Sends that follow one of the same claim, method and amount within a day.
WITH gaps AS (
    SELECT bill_id, pm_sk, lag(bill_id) OVER series AS previous_bill_id,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER series) AS microseconds
    FROM billing WHERE pm_sk IS NOT NULL AND created_at IS NOT NULL
    WINDOW series AS (PARTITION BY pm_sk, sending_method, charges ORDER BY created_at, bill_id)
)
SELECT bill_id, pm_sk, previous_bill_id, microseconds // 1000000 AS gap_seconds
FROM gaps WHERE microseconds <= 86400000000
