-- uses: log_lines
SELECT ds,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.page') IS DISTINCT FROM 'OBJECT' THEN 'no_page'
            WHEN TRY_CAST(regexp_extract(doc ->> '$.ts', '^-?[0-9]+$') AS BIGINT) IS NULL THEN 'bad_ts'
            WHEN (doc ->> '$.common.mid') IS NULL OR (doc ->> '$.common.sid') IS NULL THEN 'no_session'
            ELSE 'ok'
       END AS status,
       count(*) AS line_count
FROM log_lines
GROUP BY ALL
