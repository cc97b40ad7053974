-- uses: line_records
SELECT * EXCLUDE (raw, loaded_at, is_latest) FROM line_records
