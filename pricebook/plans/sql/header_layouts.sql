-- Distinct header rows per kind with the number of files using each.
SELECT kind, headers, count(*) AS n_files, bool_and(headers_ok) AS headers_ok, min(batch_id) AS first_batch
FROM man WHERE has_header GROUP BY kind, headers
