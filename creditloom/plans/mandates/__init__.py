"""Features and default models from the latest direct-debit attempts of an applicant."""
