"""Models trained on historical reviews and triggers."""
