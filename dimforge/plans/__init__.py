"""Table builders of the two models and their reports."""
