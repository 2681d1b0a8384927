, groups AS (
    SELECT REZ_Nr, Datum, MIT_Kurzname, Brutto, Zuzahlung, Kennzeichen, Ausgefallen, Multi, Begruendung, Text,
           ChangeDate, ChangeTime, BereitsErhalten, Teletherapie, AzhUnterbrechung, DcStatus,
           COUNT(*) AS bookings, MIN(Nr) AS first_appointment_id, MAX(Nr) AS last_appointment_id
    FROM src_appointments
    GROUP BY REZ_Nr, Datum, MIT_Kurzname, Brutto, Zuzahlung, Kennzeichen, Ausgefallen, Multi, Begruendung, Text,
             ChangeDate, ChangeTime, BereitsErhalten, Teletherapie, AzhUnterbrechung, DcStatus
    HAVING COUNT(*) > 1
)
SELECT g.first_appointment_id, g.last_appointment_id, g.bookings,
       a.receipt_id, a.appointment_date, a.employee_short, a.is_cancelled, a.gross_value
FROM groups g
JOIN stg_appointments a ON a.appointment_id = g.first_appointment_id
