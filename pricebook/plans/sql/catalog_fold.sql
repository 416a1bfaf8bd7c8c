-- Per incoming (cspcid, pid): the last non-blank and the first value of each upserted column.
, fold AS (
  SELECT cspcid, pid,
    arg_max(price_date, (file_seq, row_num)) FILTER (WHERE price_date IS NOT NULL) AS price_date_l, arg_min_null(price_date, (file_seq, row_num)) AS price_date_f,
    arg_max(description, (file_seq, row_num)) FILTER (WHERE description <> '') AS description_l, arg_min_null(description, (file_seq, row_num)) AS description_f,
    arg_max(size_id, (file_seq, row_num)) FILTER (WHERE size_id IS NOT NULL) AS size_id_l, arg_min_null(size_id, (file_seq, row_num)) AS size_id_f,
    arg_max(deposit, (file_seq, row_num)) FILTER (WHERE deposit IS NOT NULL) AS deposit_l, arg_min_null(deposit, (file_seq, row_num)) AS deposit_f,
    arg_max(wholesale, (file_seq, row_num)) FILTER (WHERE wholesale IS NOT NULL) AS wholesale_l, arg_min_null(wholesale, (file_seq, row_num)) AS wholesale_f,
    arg_max(category, (file_seq, row_num)) FILTER (WHERE category <> '') AS category_l, arg_min_null(category, (file_seq, row_num)) AS category_f,
    arg_max("group", (file_seq, row_num)) FILTER (WHERE "group" <> '') AS group_l, arg_min_null("group", (file_seq, row_num)) AS group_f,
    arg_max(supplier, (file_seq, row_num)) FILTER (WHERE supplier <> '') AS supplier_l, arg_min_null(supplier, (file_seq, row_num)) AS supplier_f,
    arg_max(sweetness, (file_seq, row_num)) FILTER (WHERE sweetness <> '') AS sweetness_l, arg_min_null(sweetness, (file_seq, row_num)) AS sweetness_f,
    arg_max(alcohol, (file_seq, row_num)) FILTER (WHERE alcohol IS NOT NULL) AS alcohol_l, arg_min_null(alcohol, (file_seq, row_num)) AS alcohol_f,
    arg_max(multiple, (file_seq, row_num)) FILTER (WHERE multiple IS NOT NULL) AS multiple_l, arg_min_null(multiple, (file_seq, row_num)) AS multiple_f,
    arg_max(province, (file_seq, row_num)) FILTER (WHERE province <> '') AS province_l, arg_min_null(province, (file_seq, row_num)) AS province_f
  FROM price_in WHERE cspcid IS NOT NULL AND pid IS NOT NULL
  GROUP BY cspcid, pid
)
