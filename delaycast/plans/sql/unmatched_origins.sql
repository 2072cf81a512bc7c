-- Origins the region map does not know.
SELECT stazPart, count(*) AS line_count, count(DISTINCT numTreno) AS trains
FROM feed_rows f
WHERE stazPart IS NOT NULL AND NOT (categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni')
  AND NOT EXISTS (SELECT 1 FROM station_regions m WHERE m.station = f.stazPart)
GROUP BY stazPart
