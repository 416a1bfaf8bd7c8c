-- Where each required header binds, per present workbook with a header row.
SELECT workbook_id, kind,
       list_filter(req, lambda h: list_position(headers, h) IS NULL) AS missing,
       bound, headers_ok
FROM man WHERE has_header
