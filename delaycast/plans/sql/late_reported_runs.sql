-- Runs first listed in a later day's export than their departure date.
WITH r AS (
  SELECT numTreno, CAST(CASE WHEN regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(oraPart, '%d/%m/%Y %H:%M:%S') END AS DATE) AS dep_date, feed_day, polled_at, poll_id, line_no
  FROM feed_rows WHERE numTreno IS NOT NULL),
f AS (
  SELECT *, row_number() OVER (PARTITION BY numTreno, dep_date ORDER BY polled_at, poll_id, line_no) AS rn
  FROM r WHERE dep_date IS NOT NULL)
SELECT numTreno, dep_date, feed_day AS first_feed_day, polled_at AS first_polled_at,
       CAST(datediff('day', dep_date, feed_day) AS INTEGER) AS days_late
FROM f WHERE rn = 1 AND feed_day > dep_date
