-- uses: first_appearance
-- Distinct first-appearance times ranked by slot count, earlier time first on ties.
SELECT first_appearance, slots, CAST(row_number() OVER (ORDER BY slots DESC, first_appearance) AS INTEGER) AS rank
FROM (SELECT first_appearance, count(*) AS slots FROM first_appearance GROUP BY first_appearance)
