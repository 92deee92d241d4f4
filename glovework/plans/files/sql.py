"""DuckDB reference query over the input tables, used to verify the file listing independently."""

from glovework.plans.sql_terms import parse_file_date

FILE_LISTING_SQL = f"""
SELECT drive_id, folder, file_name, file_id, count(*) OVER same_file AS versions, uploaded_at,
       octet_length(content) AS size_bytes,
       if(contains(file_name, '.'), lower(split_part(file_name, '.', -1)), NULL) AS extension,
       {parse_file_date("file_name")} AS file_date
FROM drive_files WHERE content IS NOT NULL
WINDOW same_file AS (PARTITION BY drive_id, folder, file_name)
QUALIFY row_number() OVER (same_file ORDER BY uploaded_at DESC, file_id DESC) = 1
"""
