"""Command-line entry point: ``python -m wakeline --help``."""

from wakeline.cli import main

main()
