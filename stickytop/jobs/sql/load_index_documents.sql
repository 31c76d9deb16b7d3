-- The export of metric-202505 loaded into metric-copy-202505.
SELECT 'metric-copy-202505' AS index_name, doc_type, source FROM index_docs WHERE index_name = 'metric-202505' AND doc_type = 'metric'
