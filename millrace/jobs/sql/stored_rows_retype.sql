SELECT event_id,
    ts - to_microseconds(microsecond(ts) % 1000) AS ts,
    CAST(user_id AS VARCHAR) AS user_text,
    CASE WHEN value = trunc(value) THEN TRY_CAST(value AS BIGINT) END AS value_int,
    TRY_CAST(TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 22)) AS DECIMAL(18, 4)) AS value_decimal
FROM events
