WITH monthly AS (
    SELECT category_id,
           date_trunc('month', order_date) AS first_day,
           round(sum(amount), 2)::DOUBLE AS revenue
    FROM catalogued_lines
    GROUP BY ALL
)
SELECT this.category_id,
       strftime(this.first_day, '%Y%m') AS order_month,
       this.revenue,
       m.revenue AS previous_month,
       y.revenue AS previous_year,
       this.revenue / nullif(m.revenue, 0) AS month_ratio,
       this.revenue / nullif(y.revenue, 0) AS year_ratio
FROM monthly this
LEFT JOIN monthly m
       ON m.category_id = this.category_id AND m.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly y
       ON y.category_id = this.category_id AND y.first_day = this.first_day - INTERVAL 1 YEAR
