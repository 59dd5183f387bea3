"""Machine learning models trained on the clinical records with Spark ML."""
