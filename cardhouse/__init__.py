"""A bank-card warehouse and fraud report on PySpark."""
