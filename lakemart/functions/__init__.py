"""Column expressions shared by all layers. They use only built-in Spark functions, with no UDFs."""
