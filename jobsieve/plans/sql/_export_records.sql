-- Records of export files whose body is a JSON array, with their position.
SELECT file_name, CAST(pos AS INTEGER) AS position, rec,
       json_extract_string(rec, '$.title') AS title, json_extract_string(rec, '$.company') AS company,
       json_extract_string(rec, '$.location') AS location, json_extract_string(rec, '$.salary') AS salary,
       nullif(json_extract_string(rec, '$.apply_link'), '') AS url,
       json_extract_string(rec, '$.description') AS description,
       json_extract_string(rec, '$.company_domain') AS company_domain,
       json_extract_string(rec, '$.company_website') AS company_website
FROM (
  SELECT file_name, pos, json_extract(body, '$[' || pos || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
        FROM export_files WHERE json_valid(body) AND json_type(body) = 'ARRAY'))
