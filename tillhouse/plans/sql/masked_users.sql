-- One masked row per user and load day.
SELECT id,
       substr(name, 1, 1) || '*' AS name,
       CASE WHEN regexp_full_match(
                phone_num, '(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}')
            THEN substr(phone_num, 1, 3) || '*' END AS phone_num,
       CASE WHEN regexp_full_match(email, '[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+')
            THEN '*@' || split_part(email, '@', 2) END AS email,
       user_level, birthday, gender, create_time, operate_time,
       CAST(strptime(ds, '%Y%m%d') AS DATE) AS loaded
FROM (SELECT DISTINCT * FROM ods_user_info)
