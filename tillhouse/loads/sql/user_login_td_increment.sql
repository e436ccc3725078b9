-- Each snapshot, computed from all rows loaded up to its day.
-- uses: masked_users, dwd_user_login
WITH accounts AS (
    SELECT night, id, create_time::DATE::VARCHAR AS signed_up
    FROM masked_users
    JOIN (VALUES ('2025-06-23'), ('2025-06-24'), ('2025-06-25')) AS nights(night) ON loaded <= night::DATE
    QUALIFY loaded = max(loaded) OVER (PARTITION BY night, id)
)
SELECT a.id AS user_id, coalesce(max(l.ds), signed_up) AS login_date_last, signed_up AS login_date_first,
       greatest(count(l.ds), 1) AS login_count_td, night AS ds
FROM accounts a
LEFT JOIN dwd_user_login l ON l.user_id = a.id AND l.ds <= night
GROUP BY night, a.id, signed_up
