"""DataFrame -> DataFrame operators: the layers, features, detectors and reports."""
