"""Training, persistence and scoring of models built from the event tables."""
