-- uses: masked_users
SELECT * EXCLUDE (loaded), '2025-06-25' AS start_date, '9999-12-31' AS end_date, '9999-12-31' AS ds
FROM masked_users
WHERE loaded <= DATE '2025-06-25'
QUALIFY loaded = max(loaded) OVER (PARTITION BY id)
