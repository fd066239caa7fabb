"""Feature preparation, models and their evaluation. A feature vector is an ``array<double>`` column, ``features``."""
