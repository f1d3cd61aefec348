"""Reference SQL (DuckDB dialect) for the weather jobs, using DuckDB's JSON
functions, where the jobs parse bodies into VARIANT values."""

_CODE_LABEL = """CASE
    WHEN code = 0 THEN 'Clear'
    WHEN code IN (1, 2, 3) THEN 'Clouds'
    WHEN code IN (45, 48) THEN 'Fog'
    WHEN code IN (51, 53, 55, 56, 57) THEN 'Drizzle'
    WHEN code IN (61, 63, 65, 66, 67, 80, 81, 82) THEN 'Rain'
    WHEN code IN (71, 73, 75, 77, 85, 86) THEN 'Snow'
    WHEN code IN (95, 96, 99) THEN 'Thunderstorm'
    ELSE 'Unknown' END"""

PARSED = f"""
WITH readable AS (
    SELECT station_id, polled_at, body, json_extract(body, '$.current') AS cur
    FROM weather_polls
    WHERE json_valid(body) AND json_type(body, '$.current') = 'OBJECT'
),
fields AS (
    SELECT station_id, polled_at, body,
        TRY_CAST(json_extract_string(cur, '$.temperature_2m') AS DOUBLE) AS temperature,
        TRY_CAST(json_extract_string(cur, '$.apparent_temperature') AS DOUBLE) AS feels_like,
        CASE WHEN json_type(cur, '$.weather_code') IS NULL THEN 0
             WHEN json_type(cur, '$.weather_code') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(cur, '$.weather_code') AS INTEGER)
             WHEN json_type(cur, '$.weather_code') = 'DOUBLE'
                  AND TRY_CAST(json_extract_string(cur, '$.weather_code') AS DOUBLE) = floor(TRY_CAST(json_extract_string(cur, '$.weather_code') AS DOUBLE))
                  THEN TRY_CAST(TRY_CAST(json_extract_string(cur, '$.weather_code') AS DOUBLE) AS INTEGER)
             END AS code,
        CASE WHEN json_type(cur, '$.wind_speed_10m') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract_string(cur, '$.wind_speed_10m') AS DOUBLE) END AS wind_speed,
        CASE WHEN json_type(cur, '$.precipitation') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract_string(cur, '$.precipitation') AS DOUBLE) END AS precipitation,
        CASE WHEN json_type(cur, '$.relative_humidity_2m') IS NULL THEN 0 ELSE TRY_CAST(json_extract_string(cur, '$.relative_humidity_2m') AS INTEGER) END AS humidity
    FROM readable
),
parsed AS (SELECT *, {_CODE_LABEL} AS condition FROM fields)"""

PARSE_WEATHER = PARSED + """
SELECT station_id, polled_at, temperature, feels_like, code, condition, wind_speed, precipitation, humidity
FROM parsed
"""

BUSINESS_HOURS = """
SELECT station_id, polled_at, polled_at + INTERVAL 2 HOUR AS local_time
FROM weather_polls WHERE hour(polled_at + INTERVAL 2 HOUR) BETWEEN 8 AND 20
"""

HOURLY_WEATHER_LOG = PARSED + """,
local AS (
    SELECT *, date_trunc('hour', polled_at + INTERVAL 2 HOUR) AS recorded_at FROM parsed
    WHERE hour(polled_at + INTERVAL 2 HOUR) BETWEEN 8 AND 20
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, recorded_at ORDER BY polled_at, body) AS rn FROM local
)
SELECT station_id, recorded_at,
    TRY_CAST(round(temperature, 2) AS DECIMAL(5,2)) AS temperature,
    TRY_CAST(round(feels_like, 2) AS DECIMAL(5,2)) AS feels_like,
    condition,
    TRY_CAST(round(wind_speed, 2) AS DECIMAL(5,2)) AS wind_speed,
    TRY_CAST(round(precipitation, 2) AS DECIMAL(5,2)) AS precipitation,
    humidity
FROM firsts WHERE rn = 1
"""
