-- uses: final_status
SELECT id, test, appointment, CASE WHEN final_status = 'booked' THEN 1 ELSE 0 END AS code FROM final_status
