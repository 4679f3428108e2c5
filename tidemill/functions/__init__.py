"""Column expressions for dates, monetary amounts, and the CSV, JSON and Avro formats."""
