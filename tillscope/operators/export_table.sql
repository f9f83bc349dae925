-- export_table: the expected result, as DuckDB SQL over the stored tables.
SELECT * FROM store_prices
