WITH feed AS (
  SELECT TRY_CAST(numTreno AS INTEGER) AS num, TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S') AS dep, stazPart, categoria, ritardoArr,
         row_number() OVER (PARTITION BY TRY_CAST(numTreno AS INTEGER), TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S')
                            ORDER BY polled_at DESC, poll_id DESC, line_no DESC) AS place
  FROM feed_rows WHERE regexp_full_match(numTreno, '[+-]?[0-9]+') AND regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
), history AS (
  SELECT TRY_CAST(numTreno AS INTEGER) AS num, TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S') AS dep, stazPart, categoria, ritardoArr,
         row_number() OVER (PARTITION BY TRY_CAST(numTreno AS INTEGER), TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S')
                            ORDER BY source_file DESC, line_no DESC) AS place
  FROM history_runs WHERE regexp_full_match(numTreno, '[+-]?[0-9]+') AND regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
), runs AS (
  SELECT * FROM feed WHERE place = 1 AND num IS NOT NULL AND dep IS NOT NULL
  UNION ALL
  SELECT * FROM history h WHERE place = 1 AND num IS NOT NULL AND dep IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM feed f WHERE f.num = h.num AND f.dep = h.dep)
), rows AS (
  SELECT CAST(date_trunc('month', dep) AS DATE) AS month, coalesce(region, 'unkown') AS regione,
         translate(trim(coalesce(categoria, ''), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS categoria,
         CASE WHEN regexp_full_match(ritardoArr, '[+-]?[0-9]+') THEN TRY_CAST(ritardoArr AS INTEGER) END AS delay
  FROM runs LEFT JOIN station_regions ON station = stazPart
)
SELECT CASE grouping(regione, categoria) WHEN 0 THEN 'class' WHEN 1 THEN 'region' ELSE 'month' END AS level, month,
       coalesce(regione, '') AS regione, coalesce(categoria, '') AS categoria, count(*) AS runs, count(delay) AS arrived,
       count_if(delay <= 5) AS on_time, avg(delay) AS avg_arr
FROM rows GROUP BY GROUPING SETS ((month, regione, categoria), (month, regione), (month))
