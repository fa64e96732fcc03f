-- uses: first_appearance, posting_waves
SELECT DISTINCT w.wave, f.id FROM first_appearance f JOIN posting_waves w USING (first_appearance)
