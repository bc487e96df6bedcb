-- uses: history_surrogate_keys
SELECT user_sk, contact_history_backfill.*
FROM contact_history_backfill JOIN history_surrogate_keys USING (user_id, effective_start_date)
