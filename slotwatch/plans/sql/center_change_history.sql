-- Stretches of a center's runs with the same details.
WITH listed AS (
  SELECT center_id, CAST(grab_time AS TIMESTAMP) AS grab, name, address, web, appointments_url, age_group, latitude, longitude
  FROM centers WHERE regexp_full_match(grab_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') AND try_cast(grab_time AS TIMESTAMP) IS NOT NULL
), best AS (
  SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY center_id, grab ORDER BY name DESC NULLS LAST, address DESC NULLS LAST,
    web DESC NULLS LAST, appointments_url DESC NULLS LAST, age_group DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
), texts AS (
  SELECT *, concat_ws('|', coalesce('+' || name, '-'), coalesce('+' || address, '-'), coalesce('+' || web, '-'), coalesce('+' || appointments_url, '-'),
    coalesce('+' || age_group, '-'), coalesce('+' || latitude, '-'), coalesce('+' || longitude, '-')) AS t FROM best
), marked AS (
  SELECT *, CASE WHEN t IS DISTINCT FROM lag(t) OVER (PARTITION BY center_id ORDER BY grab) THEN 1 ELSE 0 END AS opens FROM texts
), numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY center_id ORDER BY grab) AS INT) AS version FROM marked
)
SELECT center_id, version, min(grab) AS valid_from, lead(min(grab)) OVER (PARTITION BY center_id ORDER BY version) AS valid_to, count(*) AS runs,
       any_value(name) AS name, any_value(address) AS address, any_value(web) AS web, any_value(appointments_url) AS appointments_url,
       any_value(age_group) AS age_group, any_value(latitude) AS latitude, any_value(longitude) AS longitude
FROM numbered GROUP BY center_id, version
