"""Analytics beyond the standard reports: locations, trends, travel times and fare outliers.

All functions take conformed trips. Those that use dropoff times expect unknown values to be
null; see `cabstand.schema.with_null_dropoffs`.
"""
