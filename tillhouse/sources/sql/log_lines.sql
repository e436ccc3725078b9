-- Every log line with its ISO load day; doc is null unless the line is a JSON object.
SELECT log,
       CASE WHEN json_valid(log) THEN CASE WHEN json_type(log) = 'OBJECT' THEN log END END AS doc,
       strftime(strptime(ds, '%Y%m%d'), '%Y-%m-%d') AS ds
FROM ods_log
