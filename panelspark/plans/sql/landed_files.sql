-- Landed weather files with their parse state and, for valid files, their records.
SELECT path, length, content,
       CASE
         WHEN content IS NULL OR length = 0 OR content = '' THEN 'zero_bytes'
         WHEN NOT coalesce(json_valid(content), false) OR json_type(content::JSON) <> 'ARRAY'
              OR NOT coalesce(list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                         lambda x: json_type(x) = 'OBJECT')), true)
           THEN 'corrupt'
         WHEN json_array_length(content) = 0 THEN 'no_records'
         ELSE 'ok'
       END AS file_state
FROM climate_files
