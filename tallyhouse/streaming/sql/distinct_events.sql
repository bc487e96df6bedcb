-- uses: clean_activity
SELECT DISTINCT activity_id, user_id, activity_type, activity_date FROM clean_activity
