-- Every collection copied to <index>-copy.
SELECT index_name || '-copy' AS index_name, doc_type, source FROM index_docs
