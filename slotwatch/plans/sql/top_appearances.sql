-- uses: ranked_appearances
SELECT rank, first_appearance, slots FROM ranked_appearances WHERE rank <= 5
