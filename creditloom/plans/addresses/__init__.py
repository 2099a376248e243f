"""Address request preparation and response parsing for the location services."""
