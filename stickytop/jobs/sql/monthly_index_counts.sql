-- Documents and distinct bodies per index and type.
SELECT index_name, doc_type, count(*) AS docs, count(DISTINCT source) AS bodies FROM index_docs GROUP BY ALL
