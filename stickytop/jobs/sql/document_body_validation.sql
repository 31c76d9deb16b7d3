-- Stored bodies that break the metric document schema.
WITH d AS (
    SELECT doc_id, CASE WHEN json_valid(source) THEN source END AS source FROM index_docs
), r AS (
    SELECT doc_id, CASE
        WHEN source IS NULL OR json_type(source) <> 'OBJECT' THEN 'json'
        WHEN coalesce(json_type(source, '$.appId'), '') <> 'VARCHAR' THEN 'appId'
        WHEN coalesce(json_type(source, '$.content'), '') <> 'VARCHAR' THEN 'content'
        WHEN coalesce(json_type(source, '$.count'), '') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'count'
        WHEN coalesce(json_type(source, '$.lastTimestamp'), '') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'lastTimestamp'
        WHEN coalesce(json_type(source, '$.insertTimestamp'), '') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'insertTimestamp'
        WHEN coalesce(json_type(source, '$.mark'), '') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'mark'
    END AS reason FROM d
)
SELECT doc_id, reason FROM r WHERE reason IS NOT NULL
