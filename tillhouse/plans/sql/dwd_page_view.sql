-- uses: page_views
SELECT province_id, brand, channel, is_new, model, mid_id, operate_system, user_id, version_code,
       page_item, page_item_type, last_page_id, page_id, from_pos_id, from_pos_seq, refer_id,
       viewed_at::DATE::VARCHAR AS date_id, strftime(viewed_at, '%Y-%m-%d %H:%M:%S') AS view_time,
       session_id, during_time, ds
FROM page_views
