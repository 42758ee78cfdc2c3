"""Checks of what the monthly files hold: drift, strays, copies, corrections, charges and zones."""
