-- uses: current_salaries
SELECT pay.*, staff.* EXCLUDE (id)
FROM employees AS staff
JOIN current_salaries AS pay ON pay.employee_id = staff.id
