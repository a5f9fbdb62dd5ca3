"""Load, validate, aggregate and convert station lists delivered every ten minutes, using Apache Spark."""
