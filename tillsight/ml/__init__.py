"""Feature encoding, regression models, and model validation, export and scoring."""
