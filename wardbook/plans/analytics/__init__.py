"""Reports on patient journeys, intensive care and diagnoses."""
