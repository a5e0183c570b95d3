WITH split AS (
    SELECT line_id, (FROM white_space) AS blanks,
        CASE WHEN regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";]*);){8}')
            THEN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
        END AS raw
    FROM stage_uploads WHERE line_no <> 1
), cleaned AS (
    SELECT line_id, list_transform(raw, lambda field: nullif(
        trim(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), blanks), ''
    )) AS fields
    FROM split
), timed AS (
    SELECT *, list_transform(fields[7:8], lambda field: CASE WHEN regexp_full_match(
        field, '(\d{4}-\d\d?-\d\d?|\d\d/\d\d/\d{4})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'
    ) THEN try_strptime(replace(field, 'T', ' '), [
        '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
        '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'
    ]) END) AS times
    FROM cleaned
)
SELECT line_id, CASE WHEN fields IS NULL THEN 'malformed'
        WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'no_key' ELSE 'accepted'
    END AS verdict,
    fields[1] AS order_code, fields[2] AS logger, fields[3] AS state, fields[4] AS transport_mode,
    fields[5] AS packaging, fields[6] AS thermal_range,
    times[1] AS collected_at, times[2] AS delivered_at,
    (list_count(fields[7:8]) - list_count(times))::INT AS bad_times
FROM timed
