-- uses: open_window, posting_waves
SELECT w.wave, o.id, list_sort(list_distinct(list(o.appointment_date))) AS dates
FROM open_window o JOIN posting_waves w USING (first_appearance) GROUP BY w.wave, o.id
