-- One row per record of every valid landed file, values as written (extraction time left out).
SELECT r->>'indicativo' AS indicativo, r->>'fecha' AS fecha, r->>'tm_mes' AS tm_mes, r->>'tm_max' AS tm_max,
       r->>'tm_min' AS tm_min, r->>'p_mes' AS p_mes, r->>'e' AS e, r->>'n_des' AS n_des, r->>'n_cub' AS n_cub,
       r->>'hr' AS hr, r->>'w_med' AS w_med, path AS source_file
FROM (SELECT path, unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS r
      FROM landed_files WHERE file_state = 'ok')
