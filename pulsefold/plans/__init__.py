"""Reports and jobs over the patient tables. Each takes a SparkSession and the input data directory."""
