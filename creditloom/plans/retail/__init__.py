"""Shopping features and a default model from the bill lines of a retail partner."""
