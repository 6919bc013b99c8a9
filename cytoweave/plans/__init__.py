"""Jobs that validate their parameters, run operators and publish the results."""
