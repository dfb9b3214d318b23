"""Machine learning models that derive segments from profiles instead of hand-written rules."""
