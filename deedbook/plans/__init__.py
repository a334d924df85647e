"""End-to-end jobs that take paths, run actions and say what they did."""
