-- uses: salary_history_ranked
SELECT employee_id, salary, effective_date
FROM salary_history_ranked
WHERE recency = 2 AND employee_id IS NOT NULL
