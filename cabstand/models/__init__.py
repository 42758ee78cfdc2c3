"""Models for fares, durations, tips, demand and trip anomaly detection.

Each module provides `train`, which fits a model on conformed trips and saves it to a new directory, and
`predict`, which loads it from that directory.
"""
