-- uses: free_slots, first_appearance, activity
-- Times that two tests of a center both offer, and bookings that show in both.
WITH pairs AS (
  SELECT DISTINCT a.id, a.test AS test_a, b.test AS test_b FROM first_appearance a JOIN first_appearance b ON a.id = b.id AND a.test < b.test
), shared AS (
  SELECT a.id, a.test AS test_a, b.test AS test_b, a.appointment, a.first_appearance = b.first_appearance AS together
  FROM first_appearance a JOIN first_appearance b ON a.id = b.id AND a.appointment = b.appointment AND a.test < b.test
), books AS (
  SELECT s.id, test_a, test_b, s.appointment, grab, count(DISTINCT test) AS tests
  FROM shared s JOIN activity v ON v.id = s.id AND v.appointment = s.appointment AND v.test IN (test_a, test_b) AND action = 'book' GROUP BY ALL
)
SELECT id, test_a, test_b, coalesce(s.n, 0) AS shared_slots, coalesce(s.t, 0) AS opened_together,
       coalesce(b.n, 0) AS bookings, coalesce(b.t, 0) AS booked_together
FROM pairs LEFT JOIN (SELECT id, test_a, test_b, count(*) AS n, count(*) FILTER (together) AS t FROM shared GROUP BY ALL) s USING (id, test_a, test_b)
LEFT JOIN (SELECT id, test_a, test_b, count(*) AS n, count(*) FILTER (tests = 2) AS t FROM books GROUP BY ALL) b USING (id, test_a, test_b)
