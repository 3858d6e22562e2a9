WITH photos AS (
    SELECT person_id, file_path
    FROM (SELECT person_id, unnest(identifiers) AS entry FROM persons)
    JOIN photo_files ON file_path[:-5] = entry.identifier
    WHERE NOT contains(file_path, '/') AND lower(file_path[-4:]) IN ('.jpg', '.png')
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY modified_at DESC, file_path DESC) = 1
),
existing AS (
    SELECT person_id, generate_subscripts(entries, 1)::INTEGER AS attribute_no, unnest(entries, recursive := true)
    FROM (SELECT person_id, list_filter(attributes, lambda entry: entry IS NOT NULL) AS entries FROM persons)
),
updated AS (
    SELECT person_id, file_path, max(attribute_no) AS attribute_no
    FROM existing JOIN photos USING (person_id) WHERE attribute_type = 29 GROUP BY ALL
)
SELECT person_id, attribute_no, attribute_type, coalesce(file_path, value) AS value, creator,
    if(file_path IS NULL, 'kept', 'updated') AS outcome
FROM existing LEFT JOIN updated USING (person_id, attribute_no)
UNION ALL
SELECT person_id, (SELECT count(*) + 1 FROM existing WHERE existing.person_id = photos.person_id)::INTEGER,
    29, file_path, 1, 'inserted'
FROM photos ANTI JOIN updated USING (person_id)
