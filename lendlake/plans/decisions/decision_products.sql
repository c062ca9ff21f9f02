SELECT d.decision_id, e.product
FROM decisions d JOIN reference_entries e
    ON e.kind = 'product' AND e.product.product_id = d.product_id
   AND e.effective_from <= d.requested_at::DATE
   AND d.requested_at::DATE < coalesce(e.effective_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY effective_from DESC, entry_id DESC) = 1
