-- Line where each train-number text was first seen, and all its sightings.
WITH r AS (
  SELECT numTreno, poll_id, line_no, polled_at,
         row_number() OVER (PARTITION BY numTreno ORDER BY polled_at, poll_id, line_no) AS rn,
         count(*) OVER (PARTITION BY numTreno) AS sightings
  FROM feed_rows WHERE numTreno IS NOT NULL)
SELECT numTreno, poll_id, line_no, polled_at AS first_polled_at, sightings FROM r WHERE rn = 1
