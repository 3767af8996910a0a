WITH measures AS (
    SELECT 'pregunta_1' AS table_name, Q_ORDER AS measure FROM gold_orders_per_customer
    UNION ALL SELECT 'pregunta_2', Q_ITEM FROM gold_items_per_month_category
    UNION ALL SELECT 'pregunta_3_1', subtotal_avg FROM gold_avg_ticket_day
    UNION ALL SELECT 'pregunta_3_2', TOTAL_AVG FROM gold_avg_ticket_month
    UNION ALL SELECT 'pregunta_3_3', TOTAL_AVG FROM gold_avg_ticket_year
    UNION ALL SELECT 'pregunta_4', TOTAL FROM gold_large_canceled_orders
    UNION ALL SELECT 'pregunta_5', TOTAL FROM gold_revenue_per_quarter_category
)
SELECT table_name,
       count(measure) AS row_count,
       coalesce(sum(measure::DECIMAL(38, 2)), 0)::DOUBLE AS control_total
FROM (SELECT 'pregunta_' || unnest(['1', '2', '3_1', '3_2', '3_3', '4', '5']) AS table_name)
LEFT JOIN measures USING (table_name)
GROUP BY ALL
