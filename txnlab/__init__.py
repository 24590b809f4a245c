"""Turn labelled payment transactions into training data, models and predictions on Spark."""

__version__ = "0.1.0"
