-- uses: first_appearance
SELECT id, test, appointment, first_appearance, appointment_date, first_date,
       CAST(date_diff('day', first_date, appointment_date) AS INTEGER) AS open_window
FROM (SELECT *, CAST(timezone('Europe/London', timezone('UTC', appointment)) AS DATE) AS appointment_date,
             CAST(timezone('Europe/London', timezone('UTC', first_appearance)) AS DATE) AS first_date
      FROM first_appearance)
