"""SQL statements (DuckDB dialect) of the results of the matrix product over coordinate tables."""

MATRIX_PRODUCT_SQL = """SELECT a.i, b.j, sum(a.v * b.v) AS v
FROM left_matrix a JOIN right_matrix b ON a.j = b.i
GROUP BY a.i, b.j HAVING sum(a.v * b.v) <> 0"""
