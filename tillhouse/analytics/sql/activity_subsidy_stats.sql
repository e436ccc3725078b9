-- uses: dim_activity
SELECT k.activity_rule_id, a.activity_name, count(*) AS line_count, count(DISTINCT l.order_id) AS order_count,
       coalesce(sum(l.sku_num * l.order_price), 0) AS original_amount,
       coalesce(sum(l.split_activity_amount), 0) AS activity_amount,
       activity_amount::DOUBLE / nullif(original_amount, 0)::DOUBLE AS subsidy_rate
FROM ods_order_detail l
JOIN ods_order_detail_promo k ON k.kind = 'activity' AND k.order_detail_id = l.id
LEFT JOIN dim_activity a ON a.rule_id = k.activity_rule_id
GROUP BY k.activity_rule_id, a.activity_name
