-- uses: raw_values
SELECT
    *,
    raw <> '' AND NOT CASE
        WHEN column_name = 'user_id' THEN regexp_full_match(raw, '[0-9]{1,18}')
        WHEN column_name IN ('transaction_amount', 'mdr_percentage')
            THEN regexp_full_match(raw, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
        WHEN regexp_matches(column_name, '_(time|date)$')
            THEN regexp_full_match(raw, '(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                AND try_cast(raw AS TIMESTAMP) IS NOT NULL
        ELSE true
    END AS malformed
FROM raw_values
