"""Models trained on finals to fill gaps in the reference data and predict win probabilities."""
