-- uses: decision_products
WITH breaches AS (
    SELECT decision_id, product_id, unnest(CASE
        WHEN NOT EXISTS (SELECT 1 FROM reference_entries e
                         WHERE e.kind = 'product' AND e.product.product_id = d.product_id)
            THEN ['unknown_product']
        WHEN product IS NULL THEN ['not_in_force']
        ELSE [if(product_type IS DISTINCT FROM product.product_type, 'type_differs', NULL),
              if(sharia_contract IS DISTINCT FROM product.sharia_contract, 'contract_differs', NULL),
              if(profit_rate_bps IS DISTINCT FROM product.profit_rate_bps, 'rate_differs', NULL),
              if(product.late_fee_treatment = 'charity' AND product.charity_account_ref IS NULL,
                 'no_charity_account', NULL),
              if(product.board_approval_ref IS NULL, 'no_board_approval', NULL)] END) AS breach
    FROM decisions d LEFT JOIN decision_products USING (decision_id)
)
SELECT decision_id, breach, product_id FROM breaches WHERE breach IS NOT NULL
