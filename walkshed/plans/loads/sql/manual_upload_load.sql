WITH split AS (
    SELECT upload_line_id, raw_line,
           regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",][^,]*|)){5}') AS well_shaped,
           list_transform(
               regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields,
           CASE WHEN raw_line = '' THEN 'blank'
                WHEN NOT well_shaped THEN 'bad_shape'
                WHEN regexp_full_match(fields[1], '[0-9]{12}') IS NOT TRUE THEN 'bad_id'
                WHEN len(list_filter(fields[2:4],
                                     lambda f: NOT regexp_full_match(f, '[0-9]{1,18}'))) > 0
                    THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS kept
    FROM manual_uploads
    WHERE line_no != 1
)
SELECT upload_line_id, status, kept[1] AS census_block_group, kept[2]::BIGINT AS total_population,
       kept[3]::BIGINT AS median_household_income, kept[4]::BIGINT AS employed_population,
       kept[5] AS note
FROM split
