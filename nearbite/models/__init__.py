"""Training, storing, scoring and evaluating rating models."""
