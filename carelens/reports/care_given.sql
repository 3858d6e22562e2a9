-- Every answer that records a weighing, a dose or a service.
-- uses: document_answers, readable_texts, documented_doses
WITH z_scores AS (
    SELECT doc_id, t.number FROM document_answers a LEFT JOIN readable_texts t ON t.text = a.value
    WHERE field = 'Z_Score_Weight_Age'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY answer_index DESC) = 1
)
SELECT doc_id, 'child_weighed' AS care, t.number AS child_weight, z.number AS z_score
FROM document_answers a LEFT JOIN readable_texts t ON t.text = a.value LEFT JOIN z_scores z USING (doc_id)
WHERE kind = 'growth' AND field = 'Weight_Kgs' AND coalesce(t.number, z.number) IS NOT NULL
UNION ALL SELECT doc_id, dose, NULL, NULL FROM documented_doses
UNION ALL
SELECT doc_id, service, NULL, NULL FROM document_answers
JOIN (VALUES ('vit_a', 'vitamin_a'), ('deworming_', 'mebendezol'), ('itn_', 'itn')) AS services (prefix, service)
    ON starts_with(field, prefix)
WHERE kind = 'service' AND starts_with(value, '1065') AND NOT ends_with(field, 'dose')
