SELECT CASE WHEN custom_guid NOT IN (FROM missing_tokens) THEN custom_guid END AS custom_guid,
    custom_date,
    CASE WHEN custom_text NOT IN (FROM missing_tokens) THEN custom_text END AS custom_text,
    custom_numeric
FROM custom_fields
