-- Each line's fields, its clock and force or its research, and the reason if it is rejected.
-- uses: source_lines
WITH split AS (
    SELECT *,
        string_split(line, ';') AS fields,
        regexp_extract(fields[1], '(?s)^ *(\d+):(\d+):(\d+)\.\d+..$', ['h', 'm', 's']) AS clock,
        TRY_CAST(clock['h'] AS BIGINT)::HUGEINT AS h,
        TRY_CAST(clock['m'] AS BIGINT)::HUGEINT AS m,
        TRY_CAST(clock['s'] AS BIGINT)::HUGEINT AS s
    FROM source_lines
)
SELECT * EXCLUDE (clock, h, m, s),
    h || ':' || m || ':' || s AS ig_date,
    TRY_CAST(h * 216000 + m * 3600 + s * 60 AS BIGINT) AS ig_tick,
    fields[3] AS force,
    string_split(fields[1], ':')[2] AS research,
    CASE
        WHEN source = 'tech' THEN CASE WHEN research IS NULL THEN 'bad_header' END
        WHEN ig_tick IS NULL THEN 'bad_clock'
        WHEN len(fields) < 3 THEN 'short_line'
    END AS reason
FROM split
