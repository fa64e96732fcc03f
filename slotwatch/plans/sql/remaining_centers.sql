-- uses: schedule, wave_centers
SELECT DISTINCT id FROM schedule WHERE id NOT IN (SELECT id FROM wave_centers)
