"""The jobs: import, dimensions, fact, refresh, reports, dashboards and analytics."""
