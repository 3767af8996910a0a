SELECT grain,
       period_label,
       count(*) AS tickets,
       sum(cents) / 100 AS revenue,
       ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS avg_ticket
FROM (
    SELECT unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([digits, digits[:6], digits[:4], 'all']) AS period_label,
           cents
    FROM (SELECT strftime(order_date, '%Y%m%d') AS digits, cents FROM order_tickets)
)
GROUP BY ALL
