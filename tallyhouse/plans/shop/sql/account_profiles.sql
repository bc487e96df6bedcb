-- uses: accounts, user_profile
SELECT DISTINCT user_profile.*
FROM user_profile
JOIN accounts USING (user_id, name, email)
WHERE user_profile.phone IS NOT DISTINCT FROM accounts.phone
