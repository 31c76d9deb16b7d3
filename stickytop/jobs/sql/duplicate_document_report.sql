-- Bodies stored more than once in one index and type.
SELECT index_name, doc_type, source, count(*) AS docs, min(doc_id) AS first_doc_id FROM index_docs GROUP BY ALL HAVING count(*) >= 2
