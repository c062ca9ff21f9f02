-- uses: bureau_xml_ingest
SELECT c.customer_key, r.*,
       row_number() OVER (PARTITION BY c.customer_key
                          ORDER BY report_ts DESC NULLS LAST, bureau_batch_id DESC) = 1 AS is_newest
FROM bureau_xml_ingest r JOIN known_customers c ON c.emirates_id = r.emirates_id
