-- Per origin region and day: runs, mean and worst arrival delay.
WITH typed AS (SELECT source_file, line_no, categoria, CASE WHEN regexp_full_match(numTreno, '[+-]?[0-9]+') THEN TRY_CAST(numTreno AS INTEGER) END AS numTreno, stazPart, oraPart, CASE WHEN regexp_full_match(ritardoPart, '[+-]?[0-9]+') THEN TRY_CAST(ritardoPart AS INTEGER) END AS ritardoPart, stazArr, oraArr, CASE WHEN regexp_full_match(ritardoArr, '[+-]?[0-9]+') THEN TRY_CAST(ritardoArr AS INTEGER) END AS ritardoArr, provvedimenti, variazioni FROM history_runs WHERE NOT (categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni')),
t AS (SELECT stazPart, ritardoArr, CAST(CASE WHEN regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(oraPart, '%d/%m/%Y %H:%M:%S') END AS DATE) AS day FROM typed WHERE ritardoArr IS NOT NULL)
SELECT coalesce(m.region, 'unkown') AS regione, day, count(*) AS runs, avg(ritardoArr) AS avg_arr, max(ritardoArr) AS max_arr
FROM t LEFT JOIN station_regions m ON m.station = t.stazPart WHERE day IS NOT NULL GROUP BY 1, 2
