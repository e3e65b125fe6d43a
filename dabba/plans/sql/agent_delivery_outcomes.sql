-- needs: curated_delivery
-- Per agent and month, orders by the outcome of their final delivery record.
WITH final AS (
  SELECT delivery_agent_id_fk AS delivery_agent_id, strftime(created_date, '%Y-%m') AS month,
         delivery_status AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id_fk
          ORDER BY _copy_data_ts DESC, modified_date DESC NULLS LAST, delivery_id DESC, delivery_agent_id_fk DESC) AS rn
        FROM curated_delivery) WHERE rn = 1
)
SELECT delivery_agent_id, month, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE status = 'Delivered') AS delivered,
       COUNT(*) FILTER (WHERE status = 'Canceled') AS canceled,
       COUNT(*) FILTER (WHERE status = 'Failed') AS failed,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Delivered', 'Canceled', 'Failed')) AS open,
       CAST(CAST((2 * COUNT(*) FILTER (WHERE status = 'Delivered') * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS delivered_pct
FROM final GROUP BY delivery_agent_id, month
