-- uses: final_status
-- Booked share of each series' past slots, as a floored whole percent.
SELECT id, test,
       count(*) FILTER (WHERE final_status = 'booked') AS booked,
       count(*) FILTER (WHERE final_status = 'available') AS available,
       (100 * count(*) FILTER (WHERE final_status = 'booked')) // count(*) AS occupancy_rate
FROM final_status GROUP BY id, test
