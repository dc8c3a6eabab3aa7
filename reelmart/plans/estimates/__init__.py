"""Fast estimates from mergeable sketches, for when exact queries would shuffle too much data."""
