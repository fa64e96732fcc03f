-- uses: schedule
SELECT id, test, age_group, appointment, grab FROM schedule
WHERE id = 19999 AND test = 'Blood Test'
  AND timezone('Europe/London', timezone('UTC', appointment)) > TIMESTAMP '2019-03-20 00:00'
  AND timezone('Europe/London', timezone('UTC', appointment)) < TIMESTAMP '2019-03-27 00:00'
