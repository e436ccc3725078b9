-- What summaries and reports show about a province.
-- uses: dim_province
SELECT id AS province_id, province_name, area_code, iso_code, iso_3166_2 FROM dim_province
