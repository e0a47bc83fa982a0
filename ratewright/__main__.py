"""CLI entry point. Run `python -m ratewright`, or pass this file to spark-submit."""

from ratewright.cli import main

main()
