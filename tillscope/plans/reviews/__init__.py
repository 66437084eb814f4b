"""Review text cleaning, profiling and triage."""
