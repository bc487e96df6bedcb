-- uses: paid_employees
SELECT employee_id, department_id, hire_date, salary FROM paid_employees
