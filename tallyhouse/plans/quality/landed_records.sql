-- Each record after the first line of each feed file, as its list of fields; an empty field is null.
WITH records AS (
    SELECT file_name, feed, unnest(regexp_extract_all(
        regexp_replace(file_text, '^[^\n]*', '') || chr(10),
        '(?:"(?:[^"]|"")*"\r?|[^,\n]*)(?:,(?:"(?:[^"]|"")*"\r?|[^,\n]*))*\n')) AS record
    FROM landed_files
    WHERE feed IN ('orders', 'subscribers')
)
SELECT file_name, feed, list_transform(
    regexp_extract_all(regexp_replace(record, '\r?\n$', ','), '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM records
WHERE NOT regexp_full_match(record, '\r?\n')
