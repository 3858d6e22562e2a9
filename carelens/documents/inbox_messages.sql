-- Each message once; `json` is null unless the body is strict JSON. DuckDB alone would allow trailing commas and NaN.
SELECT DISTINCT message_id, channel,
    CASE WHEN json_valid(body)
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN body::JSON END AS json
FROM inbox
