-- uses: first_appearance, remaining_centers
SELECT id, list_sort(list_distinct(list(test))) AS tests, list_sort(list_distinct(list(first_appearance))) AS first_appearances
FROM first_appearance WHERE id IN (SELECT id FROM remaining_centers) GROUP BY id
