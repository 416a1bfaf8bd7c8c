-- Price date from the first eight consecutive digits of each file's base name.
SELECT workbook_id, path,
       CAST(try_strptime(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), '[0-9]{8}'), ''), '%Y%m%d') AS DATE) AS price_date
FROM workbooks
