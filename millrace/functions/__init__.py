"""Record and document expressions that compile to built-in Spark SQL expressions."""
