-- uses: paid_employees
SELECT department_id, departments.name, avg(salary) AS avg_salary
FROM paid_employees
JOIN departments ON departments.id = department_id
GROUP BY ALL
HAVING avg(salary) > (SELECT sum(salary) / count(*) FROM current_salaries)
