-- Region of each line's origin by exact match, 'unkown' on a miss.
SELECT f.poll_id, f.line_no, f.stazPart, coalesce(m.region, 'unkown') AS regione
FROM feed_rows f LEFT JOIN station_regions m ON m.station = f.stazPart
