"""Training, saving, applying and evaluating classifiers."""
