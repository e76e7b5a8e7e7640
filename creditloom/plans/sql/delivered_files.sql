SELECT *, try_strptime(regexp_extract(path, '([0-9]{4}_[0-9]{2}_[0-9]{2})\.csv$', 1), '%Y_%m_%d')::DATE AS file_date
FROM extract_files
