"""End-to-end jobs: the dashboard build and one runnable job per named view."""
