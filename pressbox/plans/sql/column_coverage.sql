WITH profiles AS (
    SELECT season, count(*) AS n_rows,
           {'n': count(COLUMNS(* EXCLUDE season)),
            'is_integer': typeof(min(COLUMNS(* EXCLUDE season))) LIKE '%INT%',
            'low': min(COLUMNS(* EXCLUDE season))::VARCHAR,
            'high': max(COLUMNS(* EXCLUDE season))::VARCHAR}
    FROM plays
    GROUP BY season
)
SELECT season, column_name, n_rows, profile.n AS n_filled,
       CASE WHEN profile.is_integer THEN try_cast(profile.low AS INT) END AS min_value,
       CASE WHEN profile.is_integer THEN try_cast(profile.high AS INT) END AS max_value
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (season, n_rows)) INTO NAME column_name VALUE profile)
