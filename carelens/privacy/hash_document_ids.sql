-- uses: parsed_documents
SELECT doc_id,
    if(json_type(json, '$._id') = 'VARCHAR', md5(json ->> '_id'), json ->> '_id') AS hashed_id,
    if(json_exists(json, '$._rev'), '1-version', NULL) AS revision,
    len(json_keys(json))::INTEGER AS top_level_keys
FROM parsed_documents
