"""Entry point for ``python -m metricwatch``; see ``metricwatch.cli``."""

from metricwatch.cli import main

main()
