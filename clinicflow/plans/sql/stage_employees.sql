SELECT * FROM stg_employees
