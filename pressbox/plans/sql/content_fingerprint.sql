WITH texts AS (
    SELECT 'plays' AS table_name, season, concat_ws('|', *COLUMNS(*)) AS text
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM plays)
    UNION ALL
    SELECT 'batting', season, concat_ws('|', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM batting)
    UNION ALL
    SELECT 'pitching', season, concat_ws('|', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM pitching)
    UNION ALL
    SELECT 'fielding', season, concat_ws('|', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM fielding)
    UNION ALL
    SELECT 'team_stats', season, concat_ws('|', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM team_stats)
)
SELECT table_name, season::SMALLINT AS season, count(*) AS n_rows,
       (sum(('0x' || left(sha256(text), 12))::BIGINT) % (1::BIGINT << 48))::BIGINT AS fingerprint
FROM texts
GROUP BY ALL
