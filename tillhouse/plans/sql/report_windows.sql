-- The report windows that end on the business date, each with its first day.
SELECT recent_days, CAST(DATE '2025-06-25' - recent_days + 1 AS VARCHAR) AS first_day
FROM (VALUES (1), (7), (30)) AS lengths(recent_days)
