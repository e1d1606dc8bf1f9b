"""End-to-end jobs that compose operators and models and write results to an output directory."""
