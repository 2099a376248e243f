"""Features and default models from the customer summaries of a payment partner."""
