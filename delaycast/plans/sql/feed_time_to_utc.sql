-- Local times to UTC ISO text with the fixed two-hour offset.
SELECT poll_id, line_no, strftime((CASE WHEN regexp_full_match(oraPart, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(oraPart, '%d/%m/%Y %H:%M:%S') END) - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') AS dep_utc, strftime((CASE WHEN regexp_full_match(oraArr, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(oraArr, '%d/%m/%Y %H:%M:%S') END) - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') AS arr_utc FROM feed_rows
