WITH ran AS (
  SELECT DISTINCT TRY_CAST(numTreno AS INTEGER) AS num, CAST(TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S') AS DATE) AS day
  FROM history_runs WHERE regexp_full_match(numTreno, '[+-]?[0-9]+') AND regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
), dated AS (
  SELECT num, day, dayofweek(day) AS weekday FROM ran WHERE num IS NOT NULL AND day IS NOT NULL
), usual AS (
  SELECT weekday, num FROM dated d GROUP BY weekday, num
  HAVING 2 * count(*) > (SELECT count(DISTINCT day) FROM dated x WHERE x.weekday = d.weekday)
), days AS (
  SELECT DISTINCT feed_day AS day FROM feed_rows f WHERE EXISTS (SELECT 1 FROM feed_rows n WHERE n.feed_day = f.feed_day + 1)
), listed AS (
  SELECT DISTINCT TRY_CAST(numTreno AS INTEGER) AS num,
         coalesce(CASE WHEN regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN CAST(TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S') AS DATE) END, feed_day) AS day
  FROM feed_rows WHERE regexp_full_match(numTreno, '[+-]?[0-9]+')
), due AS (
  SELECT days.day, num FROM days JOIN usual ON weekday = dayofweek(days.day)
), gone AS (
  SELECT day, count(*) AS missing, list(num ORDER BY num) AS trains FROM due ANTI JOIN listed USING (day, num) GROUP BY day
), more AS (
  SELECT day, count(*) AS extra FROM listed ANTI JOIN due USING (day, num) WHERE num IS NOT NULL GROUP BY day
)
SELECT day, (SELECT count(*) FROM due WHERE due.day = days.day) AS expected, coalesce(missing, 0) AS missing,
       coalesce(trains, []) AS trains, coalesce(extra, 0) AS extra
FROM days LEFT JOIN gone USING (day) LEFT JOIN more USING (day)
