"""Credit bureau accounts: data quality, loan term estimation and applicant affordability."""
