SELECT DISTINCT gid,
       nullif(try_cast(regexp_extract(attendance, '^ *([0-9]{1,9}) *$', 1) AS INT), 0)
           AS attendance,
       nullif(try_cast(regexp_extract("temp", '^ *([0-9]{1,9}) *$', 1) AS INT), 0) AS temperature,
       CASE WHEN timeofgame > 0 THEN timeofgame::INT END AS minutes,
       CASE WHEN windspeed >= 0 THEN windspeed::INT END AS wind,
       CASE translate(trim(daynight, ' '), 'NIGHTDAY', 'nightday')
            WHEN 'night' THEN true WHEN 'day' THEN false END AS is_night,
       CASE WHEN suspend BETWEEN 10000000 AND 99999999
            THEN try_strptime(suspend::VARCHAR, '%Y%m%d')::DATE END AS resumed_on
FROM game_info
