"""tillscope: loyalty-card retail analytics on Spark.

The library loads and validates a retailer's loyalty tables (customers, cards,
products, price lists, receipts and receipt lines), segments customers by
average receipt, visit frequency and churn risk, scores each customer's
product groups, and builds personal offers.  Every operator is a function from
typed DataFrames to a lazy DataFrame, so Catalyst plans the whole report.
"""

from tillscope.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
