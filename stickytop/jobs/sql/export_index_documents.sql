-- Bodies of index metric-202505, type metric.
SELECT source FROM index_docs WHERE index_name = 'metric-202505' AND doc_type = 'metric'
