-- uses: ranked_appearances
SELECT CAST(rank - 1 AS INTEGER) AS wave, first_appearance, slots FROM ranked_appearances WHERE rank IN (2, 3)
