-- One message per train-number text: its first row, sent if both times parse.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY numTreno ORDER BY polled_at, poll_id, line_no) AS rn
  FROM feed_rows WHERE numTreno IS NOT NULL),
p AS (
  SELECT *, CASE WHEN regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(oraPart, '%d/%m/%Y %H:%M:%S') END AS dep, CASE WHEN regexp_full_match(oraArr, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(oraArr, '%d/%m/%Y %H:%M:%S') END AS arr FROM f WHERE rn = 1)
SELECT numTreno, coalesce(categoria, '') AS categoria, coalesce(stazPart, '') AS stazPart,
       strftime((dep) - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') AS oraPart, coalesce(ritardoPart, '') AS ritardoPart,
       coalesce(stazArr, '') AS stazArr, coalesce(m.region, 'unkown') AS regione,
       strftime((arr) - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') AS oraArr, coalesce(ritardoArr, '') AS ritardoArr,
       coalesce(provvedimenti, '') AS provvedimenti, coalesce(variazioni, '') AS variazioni
FROM p LEFT JOIN station_regions m ON m.station = p.stazPart
WHERE dep IS NOT NULL AND arr IS NOT NULL
