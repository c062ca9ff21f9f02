SELECT decision_id, product_type, requested_amount, requested_at, decision_status, customer_key,
       strftime(requested_at, '%Y-%m') AS requested_month, origin
FROM (SELECT *, 'staged' AS origin FROM decisions
      UNION ALL BY NAME
      SELECT *, 'kept' AS origin FROM warehouse_decisions ANTI JOIN decisions USING (decision_id))
