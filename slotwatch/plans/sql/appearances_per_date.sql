-- uses: open_window
SELECT n_appearances, count(*) AS pairs
FROM (SELECT id, test, appointment_date, count(DISTINCT first_appearance) AS n_appearances FROM open_window GROUP BY ALL)
GROUP BY n_appearances
