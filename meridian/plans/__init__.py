"""Analytical jobs: pure DataFrame functions plus ``run_*`` jobs over a table folder."""
