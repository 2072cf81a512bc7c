WITH runs AS (
  SELECT TRY_CAST(numTreno AS INTEGER) AS num,
         TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S') - INTERVAL 2 HOUR AS dep, 'feed' AS side
  FROM feed_rows
  WHERE regexp_full_match(numTreno, '[+-]?[0-9]+')
    AND regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  UNION ALL
  SELECT TRY_CAST(num AS INTEGER), TRY_STRPTIME(dep, '%Y-%m-%dT%H:%M:%S.%gZ'), 'topic'
  FROM (
    SELECT json_extract_string(text, '$.numTreno') AS num, json_extract_string(text, '$.oraPart') AS dep
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS text
          FROM (SELECT TRY(decode(value)) AS t FROM topic_messages))
  )
  WHERE regexp_full_match(num, '[+-]?[0-9]+')
    AND regexp_full_match(dep, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
), sides AS (
  SELECT num, dep, bool_or(side = 'feed') AS feed, bool_or(side = 'topic') AS topic
  FROM runs WHERE num IS NOT NULL AND dep IS NOT NULL GROUP BY num, dep
)
SELECT CAST(dep AS DATE) AS dep_day, count_if(feed) AS feed_runs, count_if(topic) AS topic_runs,
       count_if(feed AND NOT topic) AS missing, count_if(topic AND NOT feed) AS unexpected
FROM sides GROUP BY dep_day
