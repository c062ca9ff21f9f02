-- uses: fraud_score_ingest
WITH citations AS (
    SELECT decision_id, CASE WHEN json_type(doc, '$.fraud.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             THEN (doc ->> '$.fraud.score')::DOUBLE END AS score
    FROM (SELECT decision_id, try_cast(inputs AS JSON) AS doc FROM decision_snapshots)
    WHERE json_type(doc, '$.fraud') = 'OBJECT'
), checked AS (
    SELECT provider_request_ts::DATE AS day, decision_id IN (SELECT decision_id FROM citations) AS cited,
           EXISTS (SELECT 1 FROM citations c
                   WHERE c.decision_id = f.decision_id AND c.score IS NOT DISTINCT FROM f.score) AS same
    FROM fraud_score_ingest f
)
SELECT day, count(*) AS silver_rows, count(*) FILTER (NOT cited) AS missing_in_gold,
       count(*) FILTER (cited AND NOT same) AS score_differs, missing_in_gold + score_differs = 0 AS passed
FROM checked GROUP BY day
