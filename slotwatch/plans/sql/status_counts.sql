-- uses: final_status
SELECT id, test, final_status, count(*) AS slots FROM final_status GROUP BY ALL
