-- uses: wave_centers
SELECT id FROM wave_centers WHERE wave = 1 INTERSECT SELECT id FROM wave_centers WHERE wave = 2
