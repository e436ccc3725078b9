-- The log lines that hold a page object, flattened; viewed_at is ts on the shop's clock.
-- uses: log_lines
SELECT *, epoch_ms(ts) + INTERVAL 8 HOUR AS viewed_at
FROM (
    SELECT log,
           ds,
           doc ->> '$.common.ba' AS brand,
           doc ->> '$.common.ch' AS channel,
           doc ->> '$.common.is_new' AS is_new,
           doc ->> '$.common.md' AS model,
           doc ->> '$.common.mid' AS mid_id,
           doc ->> '$.common.os' AS operate_system,
           doc ->> '$.common.vc' AS version_code,
           doc ->> '$.common.sid' AS session_id,
           doc ->> '$.page.page_id' AS page_id,
           doc ->> '$.page.last_page_id' AS last_page_id,
           doc ->> '$.page.item_type' AS page_item_type,
           doc ->> '$.page.item' AS page_item,
           TRY_CAST(regexp_extract(doc ->> '$.common.ar', '^-?[0-9]+$') AS BIGINT) AS province_id,
           TRY_CAST(regexp_extract(doc ->> '$.common.uid', '^-?[0-9]+$') AS BIGINT) AS user_id,
           TRY_CAST(regexp_extract(doc ->> '$.page.from_pos_id', '^-?[0-9]+$') AS BIGINT) AS from_pos_id,
           TRY_CAST(regexp_extract(doc ->> '$.page.from_pos_seq', '^-?[0-9]+$') AS BIGINT) AS from_pos_seq,
           TRY_CAST(regexp_extract(doc ->> '$.page.refer_id', '^-?[0-9]+$') AS BIGINT) AS refer_id,
           TRY_CAST(regexp_extract(doc ->> '$.page.during_time', '^-?[0-9]+$') AS BIGINT) AS during_time,
           TRY_CAST(regexp_extract(doc ->> '$.ts', '^-?[0-9]+$') AS BIGINT) AS ts
    FROM log_lines
    WHERE json_type(doc, '$.page') = 'OBJECT'
)
