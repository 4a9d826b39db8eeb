SELECT count(*) AS n_rows, 9 AS n_columns FROM analysed_reviews
