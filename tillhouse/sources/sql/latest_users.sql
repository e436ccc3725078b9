-- Each user as last loaded.
SELECT * FROM ods_user_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY ds DESC) = 1
