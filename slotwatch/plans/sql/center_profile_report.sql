-- uses: schedule
SELECT id, list_sort(list_distinct(list(age_group))) AS age_groups, list_sort(list_distinct(list(test))) AS tests,
       count(*) AS records, count(DISTINCT (test, appointment)) AS slots, min(grab) AS first_grab, max(grab) AS last_grab
FROM schedule GROUP BY id
