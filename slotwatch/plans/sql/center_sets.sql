-- uses: schedule
SELECT id, list_sort(list_distinct(list(age_group))) AS age_groups, list_sort(list_distinct(list(test))) AS tests
FROM schedule GROUP BY id
