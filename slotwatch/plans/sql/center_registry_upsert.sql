-- One row per center: its latest listing (ties broken by name, address, web,
-- booking URL, nulls lowest), with first and last time listed.
SELECT center_id, age_group, name, web, latitude, longitude, address, appointments_url, first_seen, last_seen
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY center_id
           ORDER BY CAST(grab_time AS TIMESTAMP) DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST,
                    web DESC NULLS LAST, appointments_url DESC NULLS LAST) AS rn,
         min(CAST(grab_time AS TIMESTAMP)) OVER (PARTITION BY center_id) AS first_seen,
         max(CAST(grab_time AS TIMESTAMP)) OVER (PARTITION BY center_id) AS last_seen
  FROM centers
) WHERE rn = 1
