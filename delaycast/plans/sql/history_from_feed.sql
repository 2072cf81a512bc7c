WITH rows AS (
  SELECT *, TRY_CAST(numTreno AS INTEGER) AS num,
         TRY_STRPTIME(oraPart, '%d/%m/%Y %H:%M:%S') AS dep
  FROM feed_rows
  WHERE regexp_full_match(numTreno, '[+-]?[0-9]+')
    AND regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
), runs AS (
  SELECT num, dep, arg_max({'r': rows}, (polled_at, poll_id, line_no)).r AS r, count(DISTINCT poll_id) AS snapshots
  FROM rows WHERE num IS NOT NULL AND dep IS NOT NULL GROUP BY num, dep
)
SELECT r.categoria, num AS numTreno, r.stazPart, strftime(dep, '%d/%m/%Y %H:%M:%S') AS oraPart,
       CASE WHEN regexp_full_match(r.ritardoPart, '[+-]?[0-9]+') THEN TRY_CAST(r.ritardoPart AS INTEGER) END AS ritardoPart,
       r.stazArr, r.oraArr,
       CASE WHEN regexp_full_match(r.ritardoArr, '[+-]?[0-9]+') THEN TRY_CAST(r.ritardoArr AS INTEGER) END AS ritardoArr,
       r.provvedimenti, r.variazioni, snapshots
FROM runs
