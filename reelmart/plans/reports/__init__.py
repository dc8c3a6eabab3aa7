"""The eight standard reports, and the jobs that export reports as CSV."""
