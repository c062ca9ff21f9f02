SELECT d.*, d.requested_at::DATE AS as_of_date, e.cap,
       greatest(coalesce(d.requested_amount, 0), 0) AS amount
FROM decisions d LEFT JOIN (SELECT * FROM reference_entries WHERE kind = 'cap') e
    ON e.cap.product_id = d.product_id AND e.cap.policy_code = d.policy_code
   AND e.effective_from <= d.requested_at::DATE
   AND d.requested_at::DATE < coalesce(e.effective_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY effective_from DESC, entry_id DESC) = 1
