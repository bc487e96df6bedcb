-- uses: paid_employees
SELECT
    own.employee_id,
    own.department_id,
    own.salary,
    count(later.employee_id) AS later_hires,
    count(*) FILTER (later.salary > own.salary) AS later_hires_paid_more
FROM paid_employees AS own
LEFT JOIN paid_employees AS later
    ON later.department_id = own.department_id AND later.hire_date > own.hire_date
GROUP BY ALL
