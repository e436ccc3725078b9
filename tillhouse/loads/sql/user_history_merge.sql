-- uses: masked_users
SELECT *, end_date AS ds
FROM (
    SELECT * EXCLUDE (loaded), loaded::VARCHAR AS start_date,
           coalesce((lead(loaded) OVER (PARTITION BY id ORDER BY loaded) - 1)::VARCHAR, '9999-12-31') AS end_date
    FROM masked_users
)
