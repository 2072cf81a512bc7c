-- Snapshot lines as text, null fields as '', blank lines dropped.
SELECT poll_id, line_no, polled_at, feed_day,
       coalesce(categoria, '') AS categoria, coalesce(numTreno, '') AS numTreno,
       coalesce(stazPart, '') AS stazPart, coalesce(oraPart, '') AS oraPart,
       coalesce(ritardoPart, '') AS ritardoPart, coalesce(stazArr, '') AS stazArr,
       coalesce(oraArr, '') AS oraArr, coalesce(ritardoArr, '') AS ritardoArr,
       coalesce(provvedimenti, '') AS provvedimenti, coalesce(variazioni, '') AS variazioni
FROM feed_rows
WHERE NOT (categoria IS NULL AND numTreno IS NULL AND stazPart IS NULL AND oraPart IS NULL AND ritardoPart IS NULL
           AND stazArr IS NULL AND oraArr IS NULL AND ritardoArr IS NULL AND provvedimenti IS NULL AND variazioni IS NULL)
