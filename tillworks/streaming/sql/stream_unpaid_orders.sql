WITH updates AS (
    SELECT *, upper(trim(order_status, ' ')) AS status FROM order_updates
),
placements AS (
    SELECT DISTINCT update_id,
           order_id,
           changed_at AS placed_at,
           changed_at + INTERVAL 24 HOUR AS deadline
    FROM updates
    WHERE order_id IS NOT NULL AND change_type = 'I' AND status = 'PLACED'
)
SELECT *
FROM placements p
WHERE deadline < (SELECT max(changed_at) FROM updates)
  AND NOT EXISTS (
      SELECT 1
      FROM updates s
      WHERE s.order_id = p.order_id
        AND s.change_type <> 'D'
        AND s.status IN ('PAID', 'CANCELED')
        AND s.changed_at BETWEEN p.placed_at AND p.deadline
  )
