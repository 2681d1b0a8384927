SELECT * FROM stg_appointments
