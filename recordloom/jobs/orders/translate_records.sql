WITH judged AS (
    SELECT *, try_cast(o_totalprice::VARCHAR AS DECIMAL(35, 20)) * 100 AS cents,
           CASE WHEN o_custkey IS NULL THEN 'no_customer'
                WHEN o_orderstatus IS NULL OR o_orderstatus NOT IN ('O', 'F', 'P') THEN 'unknown_status'
                WHEN (o_totalprice >= 0 AND o_totalprice < 1e15) IS NOT TRUE THEN 'bad_amount'
                WHEN o_orderdate IS NULL THEN 'no_date' END AS reject_reason
    FROM orders
)
SELECT o_orderkey AS order_id, o_custkey AS customer_id,
       CASE o_orderstatus WHEN 'O' THEN 'Draft' WHEN 'F' THEN 'Submitted' ELSE 'Cancelled' END AS order_status,
       (CASE WHEN cents % 2 = 0.5 THEN floor(cents) ELSE round(cents) END * 0.01)::DECIMAL(18, 2) AS amount,
       'CNY' AS currency, o_orderdate AT TIME ZONE 'UTC' AS created_at, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT o_orderkey AS order_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
