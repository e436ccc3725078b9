-- uses: base
SELECT id, calendar_date::VARCHAR AS date_id, week(calendar_date)::INT AS week_id,
       isodow(calendar_date)::INT AS week_day, day(calendar_date)::INT AS day_of_month,
       month(calendar_date)::INT AS month_num, quarter(calendar_date)::INT AS quarter_num,
       year(calendar_date)::INT AS year_num, is_workday, name AS holiday_name, '2025-06-25' AS ds
FROM base
WHERE kind = 'date_info'
