"""Health-insurance claims processing on Spark: intake, adjudication, payment, recovery and collection."""
