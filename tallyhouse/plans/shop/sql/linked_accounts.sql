-- uses: clean_users
WITH RECURSIVE contacts AS (
    SELECT
        user_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM clean_users WHERE email LIKE '%@%'
    UNION
    SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM clean_users WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
),
reachable AS (
    SELECT user_id, user_id AS other FROM clean_users
    UNION
    SELECT reachable.user_id, theirs.user_id
    FROM reachable
    JOIN contacts AS own ON own.user_id = reachable.other
    JOIN contacts AS theirs USING (contact)
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY ALL
