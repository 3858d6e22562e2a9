-- uses: parsed_documents
WITH RECURSIVE nodes AS (
    SELECT doc_id, coalesce(type, '') AS doc_type, unnest(json_keys(json)) AS path,
        unnest(json -> '$.*') AS node, unnest(json_type(json, '$.*')) AS shape
    FROM parsed_documents
    UNION ALL
    SELECT doc_id, doc_type,
        path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(shape = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]'))),
        unnest(if(shape = 'OBJECT', json_type(node, '$.*'), json_type(node, '$[*]')))
    FROM nodes WHERE shape IN ('OBJECT', 'ARRAY')
)
SELECT doc_type, path,
    CASE WHEN shape = 'VARCHAR' THEN 'string' WHEN shape IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(shape) END AS json_type,
    count(*) AS occurrences, count(DISTINCT doc_id) AS documents
FROM nodes
GROUP BY ALL
