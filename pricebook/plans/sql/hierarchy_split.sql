-- Group and category of each kept price row's hierarchy.
SELECT workbook_id, row_num, hierarchy, "group", category FROM pproj
