-- The numbered lines of every uploaded file.
WITH files AS (
    SELECT path, regexp_split_to_array(content, '\r\n|\r|\n') AS parts,
        if(parts[-1] = '', parts[:-2], parts) AS lines
    FROM upload_files
)
SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
