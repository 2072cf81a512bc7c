-- Runs whose arrival delay changed within one export day.
WITH r AS (
  SELECT feed_day, numTreno, ritardoArr, poll_id,
         row_number() OVER (PARTITION BY feed_day, numTreno ORDER BY polled_at, poll_id, line_no) AS rf,
         row_number() OVER (PARTITION BY feed_day, numTreno ORDER BY polled_at DESC, poll_id DESC, line_no DESC) AS rl
  FROM feed_rows WHERE numTreno IS NOT NULL AND ritardoArr IS NOT NULL AND NOT (categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni'))
SELECT feed_day, numTreno, max(CASE WHEN rf = 1 THEN ritardoArr END) AS first_value,
       max(CASE WHEN rl = 1 THEN ritardoArr END) AS last_value,
       count(DISTINCT ritardoArr) AS "values", count(DISTINCT poll_id) AS polls
FROM r GROUP BY feed_day, numTreno HAVING count(DISTINCT ritardoArr) >= 2
