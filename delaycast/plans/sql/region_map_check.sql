-- Region-map entries that differ only by case, hyphens or white space.
WITH n AS (
  SELECT upper(regexp_replace(replace(regexp_replace(station, '^\s+|\s+$', '', 'g'), '-', ' '), '\s+', ' ', 'g')) AS norm_station, station, region
  FROM station_regions)
SELECT norm_station, count(*) AS entries, count(DISTINCT region) AS regions, list(station ORDER BY station) AS stations
FROM n GROUP BY norm_station HAVING count(*) >= 2
