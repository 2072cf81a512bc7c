-- Per poll: lines, blank and header lines, train numbers first seen there.
WITH p AS (
  SELECT poll_id, min(polled_at) AS polled_at, min(feed_day) AS feed_day, count(*) AS lines,
         count(*) FILTER (WHERE categoria IS NULL AND numTreno IS NULL AND stazPart IS NULL AND oraPart IS NULL
            AND ritardoPart IS NULL AND stazArr IS NULL AND oraArr IS NULL AND ritardoArr IS NULL
            AND provvedimenti IS NULL AND variazioni IS NULL) AS blank,
         count(*) FILTER (WHERE categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni') AS headers
  FROM feed_rows GROUP BY poll_id),
a AS (
  SELECT poll_id, count(*) AS n FROM (
    SELECT poll_id, row_number() OVER (PARTITION BY numTreno ORDER BY polled_at, poll_id, line_no) AS rn
    FROM feed_rows WHERE numTreno IS NOT NULL) WHERE rn = 1 GROUP BY poll_id),
d AS (
  SELECT poll_id, count(*) AS n FROM (
    SELECT poll_id, row_number() OVER (PARTITION BY feed_day, numTreno ORDER BY polled_at, poll_id, line_no) AS rn
    FROM feed_rows WHERE numTreno IS NOT NULL) WHERE rn = 1 GROUP BY poll_id)
SELECT p.poll_id, p.polled_at, p.feed_day, p.lines, p.blank, p.headers,
       coalesce(a.n, 0) AS new_trains, coalesce(d.n, 0) AS new_trains_day
FROM p LEFT JOIN a ON a.poll_id = p.poll_id LEFT JOIN d ON d.poll_id = p.poll_id
